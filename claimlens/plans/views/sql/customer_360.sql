SELECT customer_id, full_name, city, state,
       count(DISTINCT policy_id) AS total_policies,
       count(DISTINCT claim_id) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS lifetime_claimed_eur,
       sum(approved_amount)::DECIMAL(22, 2) AS lifetime_approved_eur,
       sum(premium_amount)::DECIMAL(22, 2) AS lifetime_premiums_eur,
       max(risk_score) AS highest_risk_score,
       count(*) FILTER (status = 'Fraud Suspected') AS fraud_flags_count,
       CASE WHEN highest_risk_score >= 85 THEN 'CRITICAL' WHEN highest_risk_score >= 65 THEN 'HIGH'
            WHEN highest_risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS customer_risk_tier
FROM {{customer_lines}}
GROUP BY customer_id, full_name, city, state
