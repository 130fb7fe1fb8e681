-- Each stage's own statement, run over the claims that the stage before left.
WITH taken_in AS MATERIALIZED (
    SELECT *, 'stored' AS origin FROM claims
    UNION ALL BY NAME
    SELECT *, 'submitted' AS origin FROM {{claim_intake}} WHERE outcome = 'accepted'
),
merged AS MATERIALIZED (WITH claims AS (FROM taken_in) FROM {{claim_change_merge}}),
audited AS (
    WITH claims AS (FROM taken_in)
    SELECT record_id AS claim_id, claim_date, count(*) AS entries FROM {{audit_status_changes}} GROUP BY ALL
),
flagged AS (WITH claims AS (FROM merged) FROM {{run_fraud_check}})
SELECT claim_id, claim_date, origin, coalesce(new_status, merged.status) AS status, merged.approved_amount,
       coalesce(entries, 0) + (flag_id IS NOT NULL)::BIGINT AS audit_entries_added, risk_score AS new_risk_score
FROM taken_in
JOIN merged USING (claim_id, claim_date)
LEFT JOIN audited USING (claim_id, claim_date)
LEFT JOIN flagged USING (claim_id, claim_date)
