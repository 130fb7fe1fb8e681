SELECT claim_id, claim_date, policy_id, claim_amount, claims.status AS stored_status,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM claims LEFT JOIN {{last_changes}} latest USING (claim_id)
WHERE if(change_id IS NULL, claims.status, latest.status) = 'Fraud Suspected'
