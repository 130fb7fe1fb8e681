-- The flat join that the customer figures are defined over.
SELECT customer_id, full_name, city, state, policy_id, premium_amount,
       claim_id, claim_amount, approved_amount, claims.status, risk_score
FROM customers
LEFT JOIN policies USING (customer_id)
LEFT JOIN claims USING (policy_id)
LEFT JOIN fraud_flags USING (claim_id)
