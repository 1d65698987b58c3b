SELECT 'raw_customers' AS source_table, customer_id AS id, count(*) AS copies
FROM raw_customers GROUP BY customer_id, customer_name, email, country, created_at HAVING count(*) > 1
UNION ALL
SELECT 'raw_subscriptions', subscription_id, count(*)
FROM raw_subscriptions
GROUP BY subscription_id, customer_id, plan_name, monthly_price, start_date, end_date, status HAVING count(*) > 1
UNION ALL
SELECT 'raw_invoices', invoice_id, count(*)
FROM raw_invoices GROUP BY invoice_id, subscription_id, invoice_date, amount, currency, status HAVING count(*) > 1
