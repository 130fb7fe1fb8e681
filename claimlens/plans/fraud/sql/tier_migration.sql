WITH all_flags AS (
    SELECT claim_id, risk_score FROM fraud_flags
    UNION ALL
    SELECT claim_id, risk_score FROM {{rule_scores}} WHERE is_open AND risk_score > 50
)
SELECT today.customer_risk_tier AS old_tier, checked.customer_risk_tier AS new_tier, count(*) AS customer_count
FROM {{customer_360}} today
JOIN (WITH fraud_flags AS (FROM all_flags) FROM {{customer_360}}) checked USING (customer_id)
GROUP BY ALL
