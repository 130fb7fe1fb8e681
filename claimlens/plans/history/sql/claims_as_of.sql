WITH nearest AS (
    SELECT record_id AS claim_id,
           arg_max(new_status, version) FILTER (changed_at < TIMESTAMP '2025-01-01') AS earlier,
           arg_min(old_status, version) FILTER (changed_at >= TIMESTAMP '2025-01-01') AS later
    FROM {{status_entries}}
    GROUP BY record_id
)
SELECT claim_id, claim_date, coalesce(earlier, later, status) AS status_then, status AS status_now,
       CASE WHEN earlier IS NOT NULL THEN 'earlier_entry' WHEN later IS NOT NULL THEN 'later_entry' ELSE 'stored' END AS source
FROM claims LEFT JOIN nearest USING (claim_id)
WHERE claim_date < DATE '2025-01-01'
