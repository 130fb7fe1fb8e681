WITH entries AS (
    SELECT *, record_id IN (SELECT claim_id FROM claims) AS is_stored,
           EXISTS (FROM claims WHERE claim_id = record_id AND status = new_status) AS is_borne_out
    FROM {{status_entries}}
)
SELECT log_id, finding, record_id, old_status, new_status
FROM (
    SELECT 'broken_chain' AS finding, * FROM entries WHERE previous_status <> old_status
    UNION ALL SELECT 'unknown_claim', * FROM entries WHERE next_at IS NULL AND NOT is_stored
    UNION ALL SELECT 'status_mismatch', * FROM entries WHERE next_at IS NULL AND is_stored AND NOT is_borne_out
)
