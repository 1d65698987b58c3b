WITH held AS (
    SELECT customer_id, date_trunc('month', start_date) AS s,
           CASE WHEN status = 'cancelled' THEN date_trunc('month', end_date) ELSE DATE '9999-01-01' END AS e
    FROM stg_subscriptions
    WHERE start_date <= DATE '2026-07-28' AND (status <> 'cancelled' OR end_date IS NOT NULL)
      AND customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
), cohorts AS (
    SELECT customer_id, min(s) AS c FROM held GROUP BY customer_id
), grid AS (
    SELECT customer_id, c, unnest(range(0, date_diff('month', c, DATE '2026-07-01') + 1)) AS k FROM cohorts
)
SELECT c::DATE, k::INT, count(*), count(*) FILTER (kept), count(*) FILTER (kept) / count(*)
FROM (
    SELECT g.c, g.k, bool_or(h.s <= g.c + to_months(g.k::INT) AND h.e >= g.c + to_months(g.k::INT)) AS kept
    FROM grid g JOIN held h USING (customer_id) GROUP BY g.customer_id, g.c, g.k
)
GROUP BY c, k
