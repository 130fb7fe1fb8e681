SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS scope, state, city,
       count(*) AS customer_count, count(*) FILTER (highest_risk_score >= 80) AS high_risk_customers
FROM (SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, highest_risk_score FROM {{customer_360}})
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
