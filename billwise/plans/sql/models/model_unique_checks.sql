SELECT 'stg_customers' AS model, 'customer_id' AS column_name, customer_id AS value, count(*) AS occurrences
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_subscriptions' AS model, 'subscription_id' AS column_name, subscription_id AS value, count(*) AS occurrences
FROM stg_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_invoices' AS model, 'invoice_id' AS column_name, invoice_id AS value, count(*) AS occurrences
FROM stg_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'int_paid_invoices' AS model, 'invoice_id' AS column_name, invoice_id AS value, count(*) AS occurrences
FROM int_paid_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'int_month_spine' AS model, 'month_start' AS column_name, strftime(month_start, '%Y-%m-%d') AS value, count(*) AS occurrences
FROM int_month_spine WHERE month_start IS NOT NULL GROUP BY month_start HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer_ltv' AS model, 'customer_id' AS column_name, customer_id AS value, count(*) AS occurrences
FROM dim_customer_ltv WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_churn_monthly' AS model, 'churn_month' AS column_name, strftime(churn_month, '%Y-%m-%d') AS value, count(*) AS occurrences
FROM fct_churn_monthly WHERE churn_month IS NOT NULL GROUP BY churn_month HAVING count(*) > 1
