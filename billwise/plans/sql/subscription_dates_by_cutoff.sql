SELECT subscription_id, start_date, end_date, status
FROM raw_subscriptions
WHERE CAST(nullif(trim(start_date, ' '), '') AS DATE) > DATE '2026-07-28'
   OR CAST(nullif(trim(end_date, ' '), '') AS DATE) > DATE '2026-07-28'
