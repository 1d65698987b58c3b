SELECT subscription_id, invoice_month, count(*) AS invoices
FROM stg_invoices
GROUP BY subscription_id, invoice_month
HAVING count(*) > 1
