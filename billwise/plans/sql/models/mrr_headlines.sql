WITH months AS (
    SELECT revenue_month, sum(mrr_eur) AS total, sum(paying_subscriptions) AS payers
    FROM fct_mrr_monthly_by_plan GROUP BY revenue_month
)
SELECT
    min(revenue_month) AS first_month,
    max(revenue_month) AS last_month,
    CAST(arg_max(total, revenue_month) AS DECIMAL(18, 2)) AS last_month_mrr_eur,
    CAST(arg_max(payers, revenue_month) AS BIGINT) AS last_month_paying_subscriptions,
    (SELECT revenue_month FROM months ORDER BY total DESC, revenue_month ASC LIMIT 1) AS peak_month,
    CAST(max(total) AS DECIMAL(18, 2)) AS peak_mrr_eur,
    CAST(sum(total) AS DECIMAL(18, 2)) AS total_revenue_eur
FROM months
