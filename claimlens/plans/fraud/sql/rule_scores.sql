-- Every claim on a known policy, scored by the default rules.
SELECT claims.*, customer_id, coverage_amount,
       claims.status NOT IN ('Approved', 'Rejected', 'Fraud Suspected') AS is_open,
       count(*) OVER (PARTITION BY policy_id) AS claim_count,
       claim_amount > coverage_amount * 0.7 AS high_amount,
       claim_count >= 3 AS many_claims,
       claim_date - start_date < 30 AS early_claim,
       (40 * high_amount::INT + 35 * many_claims::INT + 25 * early_claim::INT)::DECIMAL(5, 2) AS risk_score,
       concat_ws('; ', if(high_amount, 'Claim >70% of coverage', NULL), if(many_claims, 'Policy has 3+ claims', NULL),
                 if(early_claim, 'Claim <30 days after policy start', NULL)) AS flag_reason
FROM claims JOIN policies USING (policy_id)
