SELECT subscription_state, count(*) AS subscriptions,
       CAST(coalesce(sum(monthly_price), 0) AS DECIMAL(18, 2)) AS contractual_mrr_eur
FROM stg_subscriptions
GROUP BY subscription_state
