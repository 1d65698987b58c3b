SELECT source_table, column_name, failures, CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'raw_customers' AS source_table, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'country', count(*) FILTER (WHERE country IS NULL) FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM raw_customers
    UNION ALL SELECT 'raw_subscriptions', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'monthly_price', count(*) FILTER (WHERE monthly_price IS NULL) FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM raw_subscriptions
    UNION ALL SELECT 'raw_invoices', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM raw_invoices
    UNION ALL SELECT 'raw_invoices', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM raw_invoices
    UNION ALL SELECT 'raw_invoices', 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM raw_invoices
    UNION ALL SELECT 'raw_invoices', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM raw_invoices
) c
