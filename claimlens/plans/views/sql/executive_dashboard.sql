WITH totals AS (
    SELECT policy_type,
           count(DISTINCT policy_id) AS policies, count(DISTINCT claim_id) AS claims,
           count(*) FILTER (status = 'Fraud Suspected') AS suspected,
           sum(claim_amount) AS claimed, sum(approved_amount) AS paid, sum(premium_amount) AS premiums
    FROM (SELECT * EXCLUDE (status) FROM policies WHERE status = 'Active')
    LEFT JOIN claims USING (policy_id)
    GROUP BY ALL
)
SELECT policy_type, policies AS active_policies, claims AS total_claims,
       claimed::DECIMAL(22, 2) AS total_claimed_eur, paid::DECIMAL(22, 2) AS total_payout_eur,
       (((paid * 10000000)::HUGEINT // nullif(claimed * 100, 0)::HUGEINT) * 0.001)::DECIMAL(22, 2) AS payout_ratio_pct,
       suspected AS fraud_cases,
       ((suspected * 100000 // nullif(claims, 0)) * 0.001)::DECIMAL(22, 2) AS fraud_rate_pct,
       premiums::DECIMAL(22, 2) AS total_premiums_eur
FROM totals
