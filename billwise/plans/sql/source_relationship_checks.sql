SELECT 'raw_subscriptions' AS source_table, 'customer_id' AS column_name, s.customer_id AS value, s._row_id AS child_row_id
FROM raw_subscriptions s
WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'raw_invoices', 'subscription_id', i.subscription_id, i._row_id
FROM raw_invoices i
WHERE i.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_subscriptions s WHERE s.subscription_id = i.subscription_id)
