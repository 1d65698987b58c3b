SELECT current_status, count(*) AS customers,
       count(*) / (SELECT count(*) FROM dim_customer_ltv)::DOUBLE AS share
FROM dim_customer_ltv
GROUP BY current_status
