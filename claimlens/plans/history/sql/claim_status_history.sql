SELECT log_id, record_id AS claim_id, version, new_status AS status, approved_amount,
       changed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM {{status_entries}}
