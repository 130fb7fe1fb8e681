SELECT policy_id, policy_type, full_name, claim_id, claim_date, claim_amount, claims.status,
       lag(claim_date) OVER (PARTITION BY policy_id ORDER BY claim_date, claim_id) AS prev_claim_date,
       claim_date - prev_claim_date AS days_since_last_claim,
       count(*) OVER (PARTITION BY policy_id) AS total_claims_on_policy
FROM claims JOIN policies USING (policy_id) JOIN customers USING (customer_id)
