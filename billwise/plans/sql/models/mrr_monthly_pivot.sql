SELECT revenue_month,
       CAST(coalesce(sum(mrr_eur) FILTER (WHERE plan_name = 'starter'), 0) AS DECIMAL(18, 2)) AS starter_eur,
       CAST(coalesce(sum(mrr_eur) FILTER (WHERE plan_name = 'growth'), 0) AS DECIMAL(18, 2)) AS growth_eur,
       CAST(coalesce(sum(mrr_eur) FILTER (WHERE plan_name = 'scale'), 0) AS DECIMAL(18, 2)) AS scale_eur,
       CAST(coalesce(sum(mrr_eur), 0) AS DECIMAL(18, 2)) AS total_mrr_eur,
       CAST(coalesce(sum(paying_subscriptions), 0) AS BIGINT) AS total_paying_subscriptions
FROM fct_mrr_monthly_by_plan
GROUP BY revenue_month
