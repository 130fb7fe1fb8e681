WITH latest AS {{last_changes}}
SELECT claim_id, claim_date, policy_id, claim_amount, latest.status, latest.approved_amount, latest.resolution_date,
       changes AS changes_seen, changed_at AS last_changed_at
FROM claims JOIN latest USING (claim_id)
UNION ALL
SELECT claim_id, claim_date, policy_id, claim_amount, status, approved_amount, resolution_date, 0, NULL
FROM claims ANTI JOIN latest USING (claim_id)
