WITH cities AS (
    SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, count(*) AS total_claims,
           count(*) FILTER (claims.status = 'Fraud Suspected') AS fraud_cases
    FROM claims JOIN policies USING (policy_id) JOIN customers USING (customer_id)
    WHERE trim(state, ' ') <> '' AND trim(city, ' ') <> ''
    GROUP BY ALL
),
states AS (SELECT state, 100 * sum(fraud_cases) / sum(total_claims) AS state_rate_pct FROM cities GROUP BY state)
SELECT state, city,
       row_number() OVER (PARTITION BY state ORDER BY fraud_cases / total_claims DESC, total_claims DESC, city) AS place,
       total_claims, fraud_cases, 100 * fraud_cases / total_claims AS fraud_rate_pct, state_rate_pct
FROM cities JOIN states USING (state)
WHERE total_claims >= 20
QUALIFY place <= 3
