SELECT plan_name, CAST(coalesce(sum(mrr_eur), 0) AS DECIMAL(18, 2)) AS revenue_eur,
       CASE WHEN (SELECT sum(mrr_eur) FROM fct_mrr_monthly_by_plan) = 0 THEN NULL
            ELSE CAST(sum(mrr_eur) AS DOUBLE) / CAST((SELECT sum(mrr_eur) FROM fct_mrr_monthly_by_plan) AS DOUBLE) END AS share
FROM fct_mrr_monthly_by_plan
GROUP BY plan_name
