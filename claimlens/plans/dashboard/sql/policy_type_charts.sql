SELECT policy_type, coalesce(total_claims, 0) AS total_claims, total_payout_eur,
       coalesce(fraud_cases, 0) AS fraud_cases, fraud_rate_pct
FROM {{fraud_rate_by_type}} LEFT JOIN {{payout_vs_fraud}} USING (policy_type)
