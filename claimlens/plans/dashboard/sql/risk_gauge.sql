SELECT avg(risk_score) AS avg_risk_score, avg(risk_score) > 70 AS above_target,
       (SELECT count(DISTINCT customer_id) FROM {{customer_lines}} WHERE risk_score >= 80) AS high_risk_customers
FROM {{investigation_queue}}
