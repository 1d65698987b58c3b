WITH v AS (
    SELECT 'raw_customers' AS t, 'country' AS c, country AS v, _loaded_at AS l FROM raw_customers
    UNION ALL SELECT 'raw_subscriptions', 'plan_name', plan_name, _loaded_at FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'status', status, _loaded_at FROM raw_subscriptions
    UNION ALL SELECT 'raw_invoices', 'currency', currency, _loaded_at FROM raw_invoices
    UNION ALL SELECT 'raw_invoices', 'status', status, _loaded_at FROM raw_invoices
), d AS (
    SELECT t, c, v, date_trunc('month', l)::DATE AS m FROM v
), months AS (
    SELECT DISTINCT t, c, m FROM d
), n AS (
    SELECT a.t, a.c, a.m, d.v, count(*) FILTER (d.m = a.m) AS now, count(*) FILTER (d.m < a.m) AS old
    FROM months a JOIN d ON d.t = a.t AND d.c = a.c AND d.m <= a.m
    GROUP BY ALL
), s AS (
    SELECT *, sum(now) OVER w AS all_now, sum(old) OVER w AS all_old FROM n WINDOW w AS (PARTITION BY t, c, m)
)
SELECT t, c, m, sum(now)::BIGINT, count(*) FILTER (now > 0 AND old = 0), sum(abs(now / all_now - old / all_old)) / 2
FROM s WHERE all_old > 0 GROUP BY t, c, m
