WITH mrr AS (
    SELECT subscription_id, plan_name, invoice_month AS m, sum(amount_eur) AS eur
    FROM int_paid_invoices GROUP BY ALL
), pairs AS (
    SELECT coalesce(n.m, b.m + INTERVAL 1 MONTH)::DATE AS m, coalesce(n.plan_name, b.plan_name) AS plan_name,
           coalesce(b.eur, 0) AS b, coalesce(n.eur, 0) AS n
    FROM mrr n FULL JOIN mrr b
      ON n.subscription_id = b.subscription_id AND n.plan_name = b.plan_name AND n.m = b.m + INTERVAL 1 MONTH
)
SELECT f.revenue_month, f.plan_name,
       coalesce(sum(b), 0)::DECIMAL(18,2),
       coalesce(sum(n) FILTER (b = 0), 0)::DECIMAL(18,2),
       coalesce(sum(n - b) FILTER (b > 0 AND n > b), 0)::DECIMAL(18,2),
       coalesce(sum(n - b) FILTER (n > 0 AND n < b), 0)::DECIMAL(18,2),
       coalesce(sum(-b) FILTER (n = 0), 0)::DECIMAL(18,2),
       f.mrr_eur
FROM fct_mrr_monthly_by_plan f LEFT JOIN pairs p ON p.m = f.revenue_month AND p.plan_name = f.plan_name
GROUP BY f.revenue_month, f.plan_name, f.mrr_eur
