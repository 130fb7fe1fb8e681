SELECT claim_id, flag_id, customer_id, full_name AS customer_name, city, policy_type, coverage_amount,
       claim_type, claim_date, claim_amount, risk_score, flag_reason, review_outcome,
       (SELECT staff.full_name FROM adjusters staff WHERE staff.adjuster_id = suspected.adjuster_id) AS assigned_adjuster,
       DATE '2025-07-01' - claim_date AS days_open
FROM (FROM claims WHERE status = 'Fraud Suspected') suspected
JOIN policies USING (policy_id)
JOIN customers USING (customer_id)
LEFT JOIN fraud_flags USING (claim_id)
