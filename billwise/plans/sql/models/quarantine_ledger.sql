SELECT id, reason FROM (
    SELECT subscription_id AS id, reject_reason AS reason FROM rej_subscriptions
    UNION ALL
    SELECT invoice_id, reject_reason FROM rej_invoices
) r
ORDER BY reason, id
