SELECT 'stg_subscriptions' AS model, 'plan_name' AS column_name, plan_name AS value, count(*) AS occurrences
FROM stg_subscriptions WHERE plan_name IS NOT NULL AND plan_name NOT IN ('starter', 'growth', 'scale') GROUP BY plan_name
UNION ALL
SELECT 'fct_mrr_monthly_by_plan', 'plan_name', plan_name, count(*)
FROM fct_mrr_monthly_by_plan WHERE plan_name IS NOT NULL AND plan_name NOT IN ('starter', 'growth', 'scale') GROUP BY plan_name
UNION ALL
SELECT 'stg_subscriptions', 'status', status, count(*)
FROM stg_subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'paused', 'cancelled') GROUP BY status
UNION ALL
SELECT 'stg_subscriptions', 'subscription_state', subscription_state, count(*)
FROM stg_subscriptions WHERE subscription_state IS NOT NULL
  AND subscription_state NOT IN ('active', 'paused', 'cancelled', 'pending', 'pending_cancellation') GROUP BY subscription_state
UNION ALL
SELECT 'stg_invoices', 'currency', currency, count(*)
FROM stg_invoices WHERE currency IS NOT NULL AND currency NOT IN ('EUR', 'SEK') GROUP BY currency
UNION ALL
SELECT 'stg_invoices', 'status', status, count(*)
FROM stg_invoices WHERE status IS NOT NULL AND status NOT IN ('paid', 'failed', 'open') GROUP BY status
UNION ALL
SELECT 'rej_subscriptions', 'reject_reason', reject_reason, count(*)
FROM rej_subscriptions WHERE reject_reason IS NOT NULL
  AND reject_reason NOT IN ('unknown_plan', 'non_positive_price', 'missing_start_date', 'unknown_status') GROUP BY reject_reason
UNION ALL
SELECT 'rej_invoices', 'reject_reason', reject_reason, count(*)
FROM rej_invoices WHERE reject_reason IS NOT NULL
  AND reject_reason NOT IN ('missing_invoice_date', 'missing_amount', 'non_positive_amount', 'unsupported_currency',
                            'unknown_status', 'unknown_subscription', 'rejected_subscription') GROUP BY reject_reason
UNION ALL
SELECT 'dim_customer_ltv', 'current_status', current_status, count(*)
FROM dim_customer_ltv WHERE current_status IS NOT NULL
  AND current_status NOT IN ('active', 'pending_cancellation', 'paused', 'pending', 'cancelled', 'no_eligible_subscription')
GROUP BY current_status
