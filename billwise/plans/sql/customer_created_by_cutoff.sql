SELECT customer_id, created_at
FROM raw_customers
WHERE CAST(nullif(trim(created_at, ' '), '') AS DATE) > DATE '2026-07-28'
