WITH top AS (
    SELECT lifetime_paid_eur FROM dim_customer_ltv
    ORDER BY lifetime_paid_eur DESC, customer_id ASC NULLS LAST, customer_name ASC LIMIT 10
),
t AS (
    SELECT CAST(coalesce((SELECT sum(lifetime_paid_eur) FROM top), 0) AS DECIMAL(18, 2)) AS top10_revenue_eur,
           CAST(coalesce((SELECT sum(mrr_eur) FROM fct_mrr_monthly_by_plan), 0) AS DECIMAL(18, 2)) AS total_revenue_eur
)
SELECT top10_revenue_eur, total_revenue_eur,
       CASE WHEN total_revenue_eur = 0 THEN NULL ELSE CAST(top10_revenue_eur AS DOUBLE) / CAST(total_revenue_eur AS DOUBLE) END AS share
FROM t
