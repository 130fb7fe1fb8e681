WITH editions (report, first_day, last_day, only_type) AS (
    VALUES ('auto', DATE '2023-01-01', DATE '2024-12-31', 'Auto'), ('all', DATE '2022-01-01', DATE '2024-12-31', NULL)
)
SELECT report, policy_type, claim_type, count(*) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       sum(approved_amount)::DECIMAL(22, 2) AS total_approved_eur,
       (((total_claimed_eur * 1000)::HUGEINT // total_claims) * 0.001)::DECIMAL(22, 2) AS avg_claim_eur,
       count(*) FILTER (claims.status = 'Fraud Suspected') AS fraud_count,
       ((fraud_count * 100000 // total_claims) * 0.001)::DECIMAL(22, 2) AS fraud_rate_pct
FROM claims
JOIN policies USING (policy_id)
JOIN editions ON claim_date BETWEEN first_day AND last_day AND policy_type = coalesce(only_type, policy_type)
GROUP BY report, policy_type, claim_type
