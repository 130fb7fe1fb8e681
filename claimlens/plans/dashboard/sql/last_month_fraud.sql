SELECT month, count(claim_id) AS fraud_cases
FROM (SELECT strftime(max(claim_date) - INTERVAL 1 MONTH, '%Y-%m') AS month FROM claims)
LEFT JOIN claims ON strftime(claim_date, '%Y-%m') = month AND status = 'Fraud Suspected'
GROUP BY month
