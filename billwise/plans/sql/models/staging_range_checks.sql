SELECT model, column_name, failures, CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM (
    SELECT 'stg_subscriptions' AS model, 'monthly_price' AS column_name, count(*) FILTER (WHERE monthly_price <= 0) AS failures FROM stg_subscriptions
    UNION ALL SELECT 'stg_invoices', 'amount', count(*) FILTER (WHERE amount <= 0) FROM stg_invoices
    UNION ALL SELECT 'fct_mrr_monthly_by_plan', 'mrr_eur', count(*) FILTER (WHERE mrr_eur < 0) FROM fct_mrr_monthly_by_plan
    UNION ALL SELECT 'dim_customer_ltv', 'lifetime_paid_eur', count(*) FILTER (WHERE lifetime_paid_eur < 0) FROM dim_customer_ltv
    UNION ALL SELECT 'fct_churn_monthly', 'churned_subscriptions', count(*) FILTER (WHERE churned_subscriptions < 0) FROM fct_churn_monthly
    UNION ALL SELECT 'fct_churn_monthly', 'churned_mrr_eur', count(*) FILTER (WHERE churned_mrr_eur < 0) FROM fct_churn_monthly
) c
