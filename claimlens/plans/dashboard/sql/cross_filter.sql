WITH paths AS (
    SELECT customers.customer_id, policies.policy_id, claim_id, claim_date, premium_amount, claim_amount,
           gender = 'F' AS by_customer, policy_type = 'Auto' AS by_policy,
           claim_type = 'Theft' AND year(claim_date) = 2024 AS by_claim
    FROM customers
    FULL JOIN policies ON policies.customer_id = customers.customer_id
    FULL JOIN claims ON claims.policy_id = policies.policy_id
),
kept AS (
    SELECT 'none' AS selection, * FROM paths
    UNION ALL SELECT 'customer', * FROM paths WHERE by_customer
    UNION ALL SELECT 'policy', * FROM paths WHERE by_policy
    UNION ALL SELECT 'claim', * FROM paths WHERE by_claim
    UNION ALL SELECT 'all', * FROM paths WHERE by_customer AND by_policy AND by_claim
),
premiums AS (
    SELECT selection, sum(premium_amount) AS premiums
    FROM (SELECT DISTINCT selection, policy_id, premium_amount FROM kept)
    GROUP BY ALL
)
SELECT selection, count(DISTINCT customer_id) AS customer_count, count(DISTINCT policy_id) AS policy_count,
       count(claim_id) AS total_claims, max(premiums)::DECIMAL(22, 2) AS total_premiums_eur,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur
FROM (SELECT unnest(['none', 'customer', 'policy', 'claim', 'all']) AS selection)
LEFT JOIN kept USING (selection)
LEFT JOIN premiums USING (selection)
GROUP BY selection
