SELECT 'raw_subscriptions' AS source_table, 'monthly_price' AS column_name, monthly_price AS value, _row_id AS row_id
FROM raw_subscriptions WHERE CAST(nullif(trim(monthly_price, ' '), '') AS DECIMAL(38, 18)) <= 0
UNION ALL
SELECT 'raw_invoices', 'amount', amount, _row_id
FROM raw_invoices WHERE CAST(nullif(trim(amount, ' '), '') AS DECIMAL(38, 18)) <= 0
