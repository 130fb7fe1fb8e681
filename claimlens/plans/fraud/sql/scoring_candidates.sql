SELECT claim_id, claim_date, policy_id, claim_amount, coverage_amount, claim_count FROM {{rule_scores}} WHERE is_open
