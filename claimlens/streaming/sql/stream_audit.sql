WITH arrived AS (
    SELECT *, changed_at < max(changed_at) OVER (PARTITION BY claim_id ORDER BY change_id) AS is_late
    FROM (SELECT DISTINCT * FROM claim_changes)
)
SELECT change_id, claim_date, record_id AS claim_id, 'audit' AS kind, changed_at, old_status, old_approved_amount,
       new_status, new_approved_amount, new_resolution_date
FROM (WITH claim_changes AS (FROM arrived WHERE NOT is_late) FROM {{audit_status_changes}})
UNION ALL
SELECT change_id, claim_date, claim_id, 'late', changed_at, NULL, NULL,
       arrived.status, arrived.approved_amount, arrived.resolution_date
FROM arrived JOIN claims USING (claim_id)
WHERE is_late
