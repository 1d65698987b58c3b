SELECT subscription_id, count(*) AS base_rows,
       count(DISTINCT (subscription_id, customer_id, plan_name, monthly_price, start_date, end_date_raw, status, reject_reason)) AS versions,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows
FROM base_subscriptions
GROUP BY subscription_id
HAVING count(*) > 1
