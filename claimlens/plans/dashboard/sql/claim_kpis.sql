SELECT grouping(claim_year, policy_type, state) AS rollup_level, claim_year, policy_type, state,
       count(*) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       sum(approved_amount)::DECIMAL(22, 2) AS total_approved_eur,
       count(*) FILTER (suspected) AS fraud_cases,
       100 * fraud_cases / total_claims AS fraud_rate_pct,
       coalesce(100 * total_approved_eur::DOUBLE / nullif(total_claimed_eur, 0), 0) AS payout_ratio_pct,
       avg(claim_amount) AS avg_claim_eur,
       (sum(claim_amount) FILTER (suspected))::DECIMAL(22, 2) AS revenue_at_risk_eur
FROM (SELECT *, year(claim_date) AS claim_year, status = 'Fraud Suspected' AS suspected FROM claims)
LEFT JOIN policies USING (policy_id)
LEFT JOIN customers USING (customer_id)
GROUP BY CUBE (claim_year, policy_type, state)
HAVING count(*) > 0
