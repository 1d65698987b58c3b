WITH months AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM stg_subscriptions), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))::DATE AS m
)
SELECT s.subscription_id, m, max(s.monthly_price)::DECIMAL(10,2)
FROM stg_subscriptions s JOIN months
  ON m >= date_trunc('month', s.start_date) AND (s.status <> 'cancelled' OR m < date_trunc('month', s.end_date))
WHERE s.subscription_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM base_invoices i
    WHERE i.subscription_id = s.subscription_id AND date_trunc('month', i.invoice_date) = m)
GROUP BY s.subscription_id, m
