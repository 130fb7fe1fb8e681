WITH steps AS (
    SELECT change_id, claim_date, claim_id AS record_id, changed_at,
           if(row_number() OVER turns = 1, claims.status, lag(edit.status) OVER turns) AS old_status,
           if(row_number() OVER turns = 1, claims.approved_amount, lag(edit.approved_amount) OVER turns) AS old_approved_amount,
           edit.status AS new_status, edit.approved_amount AS new_approved_amount, edit.resolution_date AS new_resolution_date
    FROM claims JOIN (SELECT DISTINCT * FROM claim_changes) edit USING (claim_id)
    WINDOW turns AS (PARTITION BY claim_id, claim_date ORDER BY changed_at, change_id)
)
SELECT change_id, claim_date,
       (SELECT greatest(max(log_id), 0) FROM audit_log) + row_number() OVER (ORDER BY changed_at, change_id, claim_date) AS log_id,
       * EXCLUDE (change_id, claim_date),
       printf('{"status":%s,"approved_amount":%s}', to_json(old_status)::VARCHAR,
              coalesce(old_approved_amount::VARCHAR, 'null')) AS old_value,
       printf('{"status":%s,"approved_amount":%s,"resolution_date":%s}', to_json(new_status)::VARCHAR,
              coalesce(new_approved_amount::VARCHAR, 'null'), coalesce(to_json(new_resolution_date)::VARCHAR, 'null')) AS new_value
FROM steps
WHERE old_status <> new_status
