SELECT 'raw_subscriptions' AS source_table, 'plan_name' AS column_name, plan_name AS raw_value,
       lower(trim(plan_name, ' ')) AS normalized_value, count(*) AS rows,
       coalesce(lower(trim(plan_name, ' ')) IN ('starter', 'growth', 'scale'), false) AS accepted
FROM raw_subscriptions GROUP BY plan_name
UNION ALL
SELECT 'raw_subscriptions', 'status', status, lower(trim(status, ' ')), count(*),
       coalesce(lower(trim(status, ' ')) IN ('active', 'paused', 'cancelled'), false)
FROM raw_subscriptions GROUP BY status
UNION ALL
SELECT 'raw_invoices', 'status', status, lower(trim(status, ' ')), count(*),
       coalesce(lower(trim(status, ' ')) IN ('paid', 'failed', 'open'), false)
FROM raw_invoices GROUP BY status
UNION ALL
SELECT 'raw_invoices', 'currency', currency, upper(trim(currency, ' ')), count(*),
       coalesce(upper(trim(currency, ' ')) IN ('EUR', 'SEK'), false)
FROM raw_invoices GROUP BY currency
UNION ALL
SELECT 'raw_customers', 'country', country, nullif(upper(trim(country, ' ')), ''), count(*),
       coalesce(regexp_full_match(nullif(upper(trim(country, ' ')), ''), '[A-Z]{2}'), false)
FROM raw_customers GROUP BY country
