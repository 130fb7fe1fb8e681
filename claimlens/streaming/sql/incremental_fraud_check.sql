-- The result when all claims arrive in one batch.
SELECT claim_id, claim_date, policy_id, high_amount, early_claim, risk_score
FROM {{rule_scores}}
WHERE is_open AND risk_score > 50
