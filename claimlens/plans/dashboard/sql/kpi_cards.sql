SELECT count(*) AS total_claims, sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       100 * count(*) FILTER (status = 'Fraud Suspected') / greatest(count(*), 1) AS fraud_rate_pct,
       (sum(claim_amount) FILTER (status = 'Fraud Suspected'))::DECIMAL(22, 2) AS revenue_at_risk_eur,
       CASE WHEN fraud_rate_pct > 20 THEN 'RED' WHEN fraud_rate_pct >= 10 THEN 'AMBER' ELSE 'GREEN' END AS fraud_band
FROM claims
