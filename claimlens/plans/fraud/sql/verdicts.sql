-- The label of each flagged claim id: 1 if confirmed, 0 if only cleared, otherwise null.
SELECT claim_id, max(CASE review_outcome WHEN 'Confirmed Fraud' THEN 1 WHEN 'False Positive' THEN 0 END)::BIGINT AS label
FROM fraud_flags
GROUP BY claim_id
