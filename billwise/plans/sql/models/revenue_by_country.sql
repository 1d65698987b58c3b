SELECT coalesce(country, '??') AS country, count(*) AS customers,
       CAST(coalesce(sum(lifetime_paid_eur), 0) AS DECIMAL(18, 2)) AS revenue_eur,
       CAST(coalesce(sum(lifetime_paid_eur), 0) AS DOUBLE) / count(*) AS revenue_per_customer
FROM dim_customer_ltv
GROUP BY country
ORDER BY revenue_eur DESC, country ASC
