SELECT 'raw_customers' AS source_table, 'customer_id' AS column_name, customer_id AS value, count(*) AS occurrences
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_subscriptions', 'subscription_id', subscription_id, count(*)
FROM raw_subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_invoices', 'invoice_id', invoice_id, count(*)
FROM raw_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
