SELECT month, anchor_date, count(DISTINCT claim_date) AS active_days, count(*) / active_days AS rolling_3m_claims
FROM (SELECT strftime(claim_date, '%Y-%m') AS month, max(claim_date) AS anchor_date FROM claims GROUP BY ALL)
JOIN claims ON claim_date > anchor_date - INTERVAL 3 MONTH AND claim_date <= anchor_date
GROUP BY month, anchor_date
