SELECT CAST(row_number() OVER (ORDER BY lifetime_paid_eur DESC, customer_id ASC NULLS LAST, customer_name ASC) AS INTEGER) AS rank,
       customer_id, customer_name, country, current_status, plans_ever, current_plans,
       lifetime_paid_eur, paid_invoices, has_excluded_records, first_subscription_date
FROM dim_customer_ltv
ORDER BY lifetime_paid_eur DESC, customer_id ASC NULLS LAST, customer_name ASC
LIMIT 25
