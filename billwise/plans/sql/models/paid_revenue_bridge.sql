WITH sums AS (
    SELECT
        (SELECT CAST(coalesce(sum(round(CAST(nullif(trim(amount, ' '), '') AS DECIMAL(12, 2))
              * CASE upper(trim(currency, ' ')) WHEN 'EUR' THEN CAST(1.0 AS DECIMAL(18, 8)) WHEN 'SEK' THEN CAST(0.087 AS DECIMAL(18, 8)) END, 2)), 0) AS DECIMAL(18, 2))
         FROM raw_invoices WHERE lower(trim(status, ' ')) = 'paid') AS source_paid_eur,
        (SELECT CAST(coalesce(sum(mrr_eur), 0) AS DECIMAL(18, 2)) FROM fct_mrr_monthly_by_plan) AS mart_eur,
        (SELECT CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(18, 2)) FROM rej_invoices WHERE status = 'paid') AS quarantined_paid_eur,
        (SELECT CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(18, 2)) FROM stg_invoices
         WHERE status = 'paid' AND invoice_date > DATE '2026-07-28') AS after_cutoff_paid_eur
)
SELECT *, CAST(source_paid_eur - mart_eur - quarantined_paid_eur - after_cutoff_paid_eur AS DECIMAL(18, 2)) AS difference
FROM sums
