WITH starts AS (FROM policies WHERE status = 'Active'),
paths AS (
    SELECT customer_id, policy_type, [policy_id] AS ids FROM starts
    UNION ALL
    SELECT customer_id, policy_type, [policy_id, claim_id] FROM starts JOIN claims USING (policy_id)
    UNION ALL
    SELECT customer_id, policy_type, [near.policy_id, near.claim_id, far.claim_id]
    FROM starts JOIN claims near USING (policy_id) JOIN claims far ON far.policy_id = near.claim_id
)
SELECT customer_id, policy_type, len(ids) AS depth, array_to_string(ids, ' -> ') AS chain_path FROM paths
