WITH queue AS {{investigation_queue}}
SELECT selection, claim_id, claim_date, flag_id, customer_name, policy_type, claim_amount, risk_score, flag_reason,
       days_open, assigned_adjuster, CASE WHEN risk_score >= 85 THEN 'RED' WHEN risk_score >= 70 THEN 'AMBER' END AS band
FROM (
    SELECT 'all' AS selection, * FROM queue
    UNION ALL SELECT 'sliced', * FROM queue WHERE review_outcome = 'Under Review' AND policy_type = 'Auto'
    UNION ALL SELECT 'high_risk', * FROM queue WHERE risk_score >= 80
)
