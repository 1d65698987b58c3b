SELECT
    CAST(coalesce((SELECT sum(churned_subscriptions) FROM fct_churn_monthly), 0) AS BIGINT) AS churned_subscriptions,
    CAST(coalesce((SELECT sum(churned_mrr_eur) FROM fct_churn_monthly), 0) AS DECIMAL(18, 2)) AS churned_mrr_eur,
    CAST(coalesce((SELECT sum(churned_subscriptions) FROM
        (SELECT churned_subscriptions FROM fct_churn_monthly ORDER BY churn_month DESC LIMIT 12) r), 0) AS BIGINT)
        AS churned_last_12_months
