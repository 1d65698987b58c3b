SELECT customer_id,
       arg_max(subscription_state, (start_date, subscription_id, subscription_state)) AS newest_state
FROM stg_subscriptions
GROUP BY customer_id
HAVING bool_or(subscription_state = 'active')
   AND arg_max(subscription_state, (start_date, subscription_id, subscription_state)) <> 'active'
