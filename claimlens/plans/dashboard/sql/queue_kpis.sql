SELECT grouping(review_outcome, policy_type) AS rollup_level, review_outcome, policy_type,
       count(*) AS queue_rows, count(DISTINCT claim_id) AS distinct_claims, avg(risk_score) AS avg_risk_score
FROM {{investigation_queue}}
GROUP BY CUBE (review_outcome, policy_type)
HAVING count(*) > 0
