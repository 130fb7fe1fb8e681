SELECT flag_id, claim_id, flag_reason, risk_score, flagged_at, NULL::BIGINT AS reviewed_by, review_outcome
FROM {{run_fraud_check}}
