SELECT 'raw_subscriptions' AS source_table, 'plan_name' AS column_name, plan_name AS value, count(*) AS occurrences
FROM raw_subscriptions WHERE plan_name IS NOT NULL AND plan_name NOT IN ('starter', 'growth', 'scale') GROUP BY plan_name
UNION ALL
SELECT 'raw_subscriptions', 'status', status, count(*)
FROM raw_subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'paused', 'cancelled') GROUP BY status
UNION ALL
SELECT 'raw_invoices', 'currency', currency, count(*)
FROM raw_invoices WHERE currency IS NOT NULL AND currency NOT IN ('EUR') GROUP BY currency
UNION ALL
SELECT 'raw_invoices', 'status', status, count(*)
FROM raw_invoices WHERE status IS NOT NULL AND status NOT IN ('paid', 'failed', 'open') GROUP BY status
