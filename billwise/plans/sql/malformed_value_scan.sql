WITH scanned AS (
    SELECT 'raw_customers' AS source_table, 'created_at' AS column_name, _row_id AS row_id, created_at AS value, 'date' AS kind, 0 AS p FROM raw_customers
    UNION ALL SELECT 'raw_subscriptions', 'monthly_price', _row_id, monthly_price, 'decimal', 10 FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'start_date', _row_id, start_date, 'date', 0 FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'end_date', _row_id, end_date, 'date', 0 FROM raw_subscriptions
    UNION ALL SELECT 'raw_invoices', 'invoice_date', _row_id, invoice_date, 'date', 0 FROM raw_invoices
    UNION ALL SELECT 'raw_invoices', 'amount', _row_id, amount, 'decimal', 12 FROM raw_invoices
)
SELECT source_table, column_name, row_id, value
FROM scanned
WHERE nullif(trim(value, ' '), '') IS NOT NULL
  AND NOT CASE
        WHEN kind = 'date' THEN regexp_full_match(trim(value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(trim(value, ' '), '%Y-%m-%d') IS NOT NULL
        WHEN p = 10 THEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                         AND TRY_CAST(trim(value, ' ') AS DECIMAL(10, 2)) IS NOT NULL
        ELSE regexp_full_match(trim(value, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             AND TRY_CAST(trim(value, ' ') AS DECIMAL(12, 2)) IS NOT NULL
      END
