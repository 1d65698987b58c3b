WITH unpaid AS (
    SELECT s.customer_id, i.amount_eur AS eur, i.invoice_date AS d, DATE '2026-07-28' - i.invoice_date AS age
    FROM stg_invoices i JOIN stg_subscriptions s USING (subscription_id)
    WHERE i.status IN ('open', 'failed') AND i.invoice_date <= DATE '2026-07-28'
)
SELECT customer_id, count(*), sum(eur)::DECIMAL(18,2),
       sum(CASE WHEN age <= 30 THEN eur ELSE 0 END)::DECIMAL(18,2),
       sum(CASE WHEN age > 30 AND age <= 60 THEN eur ELSE 0 END)::DECIMAL(18,2),
       sum(CASE WHEN age > 60 AND age <= 90 THEN eur ELSE 0 END)::DECIMAL(18,2),
       sum(CASE WHEN age > 90 THEN eur ELSE 0 END)::DECIMAL(18,2),
       min(d)
FROM unpaid GROUP BY customer_id
