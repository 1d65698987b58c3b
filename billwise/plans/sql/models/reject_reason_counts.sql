SELECT 'subscription' AS entity, reject_reason, count(*) AS rows, CAST(NULL AS DECIMAL(18, 2)) AS amount_eur
FROM rej_subscriptions GROUP BY reject_reason
UNION ALL
SELECT 'invoice', reject_reason, count(*), CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(18, 2))
FROM rej_invoices GROUP BY reject_reason
