SELECT subscription_id, start_date, end_date
FROM raw_subscriptions
WHERE CAST(nullif(trim(end_date, ' '), '') AS DATE) < CAST(nullif(trim(start_date, ' '), '') AS DATE)
