SELECT claim_id, claim_date, policy_id, claim_amount, coverage_amount, claim_count,
       high_amount, many_claims, early_claim, risk_score, flag_reason
FROM {{rule_scores}}
WHERE is_open
