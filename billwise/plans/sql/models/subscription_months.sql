SELECT subscription_id, invoice_month,
       sum(amount_eur) FILTER (WHERE status = 'paid' AND invoice_date <= DATE '2026-07-28') AS _eur,
       count(*) FILTER (WHERE status = 'paid' AND invoice_date <= DATE '2026-07-28') AS _n,
       min(invoice_date) AS _first_date
FROM stg_invoices
GROUP BY subscription_id, invoice_month
