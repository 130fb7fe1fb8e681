SELECT claim_id, claim_date,
       (SELECT greatest(max(flag_id), 0) FROM fraud_flags) + row_number() OVER (ORDER BY claim_id, claim_date) AS flag_id,
       (SELECT greatest(max(log_id), 0) FROM audit_log) + row_number() OVER (ORDER BY claim_id, claim_date) AS log_id,
       risk_score, flag_reason, TIMESTAMP '2025-07-06 02:00:00' AS flagged_at, 'Under Review' AS review_outcome,
       status AS old_status, 'Fraud Suspected' AS new_status
FROM {{rule_scores}}
WHERE is_open AND risk_score > 50
