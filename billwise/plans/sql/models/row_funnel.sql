WITH c AS (
    SELECT
        (SELECT count(*) FROM raw_customers) AS raw_customers,
        (SELECT count(*) FROM raw_subscriptions) AS raw_subscriptions,
        (SELECT count(*) FROM raw_invoices) AS raw_invoices,
        (SELECT count(*) FROM stg_customers) AS stg_customers,
        (SELECT count(*) FROM stg_subscriptions) AS stg_subscriptions,
        (SELECT count(*) FROM stg_invoices) AS stg_invoices,
        (SELECT count(*) FROM rej_subscriptions) AS rej_subscriptions,
        (SELECT count(*) FROM rej_invoices) AS rej_invoices,
        (SELECT count(*) FROM int_paid_invoices) AS paid_invoices,
        (SELECT count(*) FROM stg_subscriptions WHERE subscription_state = 'pending_cancellation') AS pending_cancellations
)
SELECT *, (raw_customers - stg_customers) + (raw_subscriptions - stg_subscriptions - rej_subscriptions) AS collapsed FROM c
