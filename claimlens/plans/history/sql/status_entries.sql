-- The audit entries that record a change of status, each with its neighbours in the claim's trail.
WITH images AS (
    SELECT *, TRY_CAST(old_value AS JSON) AS old_image, TRY_CAST(new_value AS JSON) AS new_image
    FROM audit_log
    WHERE table_name = 'claims' AND action = 'UPDATE' AND record_id IS NOT NULL AND changed_at IS NOT NULL
)
SELECT log_id, record_id, changed_at, (old_image ->> 'status') AS old_status, (new_image ->> 'status') AS new_status,
       CASE WHEN json_type(new_image, 'approved_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(new_image ->> 'approved_amount' AS DECIMAL(12, 2)) END AS approved_amount,
       row_number() OVER trail AS version, lead(changed_at) OVER trail AS next_at,
       lag(changed_at) OVER trail AS previous_at, lag(new_image ->> 'status') OVER trail AS previous_status
FROM images
WHERE json_type(old_image, 'status') = 'VARCHAR' AND json_type(new_image, 'status') = 'VARCHAR'
WINDOW trail AS (PARTITION BY record_id ORDER BY changed_at, log_id)
