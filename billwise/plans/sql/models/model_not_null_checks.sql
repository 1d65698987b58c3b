SELECT model, column_name, failures, CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM (
    SELECT 'stg_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM stg_customers
    UNION ALL
    SELECT 'stg_customers' AS model, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS failures FROM stg_customers
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'plan_name' AS column_name, count(*) FILTER (WHERE plan_name IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'monthly_price' AS column_name, count(*) FILTER (WHERE monthly_price IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_subscriptions' AS model, 'subscription_state' AS column_name, count(*) FILTER (WHERE subscription_state IS NULL) AS failures FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_invoices' AS model, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'invoice_date' AS column_name, count(*) FILTER (WHERE invoice_date IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'invoice_month' AS column_name, count(*) FILTER (WHERE invoice_month IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'amount_eur' AS column_name, count(*) FILTER (WHERE amount_eur IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'stg_invoices' AS model, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM stg_invoices
    UNION ALL
    SELECT 'rej_subscriptions' AS model, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS failures FROM rej_subscriptions
    UNION ALL
    SELECT 'rej_subscriptions' AS model, 'reject_reason' AS column_name, count(*) FILTER (WHERE reject_reason IS NULL) AS failures FROM rej_subscriptions
    UNION ALL
    SELECT 'rej_invoices' AS model, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS failures FROM rej_invoices
    UNION ALL
    SELECT 'rej_invoices' AS model, 'reject_reason' AS column_name, count(*) FILTER (WHERE reject_reason IS NULL) AS failures FROM rej_invoices
    UNION ALL
    SELECT 'int_paid_invoices' AS model, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS failures FROM int_paid_invoices
    UNION ALL
    SELECT 'int_month_spine' AS model, 'month_start' AS column_name, count(*) FILTER (WHERE month_start IS NULL) AS failures FROM int_month_spine
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan' AS model, 'revenue_month' AS column_name, count(*) FILTER (WHERE revenue_month IS NULL) AS failures FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan' AS model, 'plan_name' AS column_name, count(*) FILTER (WHERE plan_name IS NULL) AS failures FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan' AS model, 'mrr_eur' AS column_name, count(*) FILTER (WHERE mrr_eur IS NULL) AS failures FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan' AS model, 'paid_invoices' AS column_name, count(*) FILTER (WHERE paid_invoices IS NULL) AS failures FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan' AS model, 'paying_subscriptions' AS column_name, count(*) FILTER (WHERE paying_subscriptions IS NULL) AS failures FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'subscriptions_count' AS column_name, count(*) FILTER (WHERE subscriptions_count IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'active_subscriptions' AS column_name, count(*) FILTER (WHERE active_subscriptions IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'current_status' AS column_name, count(*) FILTER (WHERE current_status IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'lifetime_paid_eur' AS column_name, count(*) FILTER (WHERE lifetime_paid_eur IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'paid_invoices' AS column_name, count(*) FILTER (WHERE paid_invoices IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'dim_customer_ltv' AS model, 'has_excluded_records' AS column_name, count(*) FILTER (WHERE has_excluded_records IS NULL) AS failures FROM dim_customer_ltv
    UNION ALL
    SELECT 'fct_churn_monthly' AS model, 'churn_month' AS column_name, count(*) FILTER (WHERE churn_month IS NULL) AS failures FROM fct_churn_monthly
    UNION ALL
    SELECT 'fct_churn_monthly' AS model, 'churned_subscriptions' AS column_name, count(*) FILTER (WHERE churned_subscriptions IS NULL) AS failures FROM fct_churn_monthly
    UNION ALL
    SELECT 'fct_churn_monthly' AS model, 'churned_mrr_eur' AS column_name, count(*) FILTER (WHERE churned_mrr_eur IS NULL) AS failures FROM fct_churn_monthly
) c
