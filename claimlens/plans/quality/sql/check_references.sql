SELECT 'policies' AS table_name, policy_id AS record_id, 'customer_id' AS column_name, customer_id AS missing_id,
       true AS enforced
FROM policies ANTI JOIN customers USING (customer_id)
UNION
SELECT 'claims', claim_id, 'policy_id', policy_id, true FROM claims ANTI JOIN policies USING (policy_id)
UNION
SELECT 'claims', claim_id, 'adjuster_id', adjuster_id, true
FROM claims ANTI JOIN adjusters USING (adjuster_id) WHERE adjuster_id IS NOT NULL
UNION
SELECT 'fraud_flags', flag_id, 'claim_id', claim_id, false FROM fraud_flags ANTI JOIN claims USING (claim_id)
UNION
SELECT 'fraud_flags', flag_id, 'reviewed_by', reviewed_by, false
FROM fraud_flags ANTI JOIN adjusters ON adjuster_id = reviewed_by WHERE reviewed_by IS NOT NULL
