SELECT strftime(claim_date, '%Y-%m') AS month, policy_type, count(*) AS total_claims,
       count(*) FILTER (claims.status = 'Fraud Suspected') AS fraud_cases, 100 * fraud_cases / total_claims AS fraud_rate_pct,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur, sum(approved_amount)::DECIMAL(22, 2) AS total_approved_eur,
       (sum(claim_amount) FILTER (claims.status = 'Fraud Suspected'))::DECIMAL(22, 2) AS revenue_at_risk_eur
FROM claims LEFT JOIN policies USING (policy_id)
GROUP BY month, policy_type
