SELECT adjuster_id, full_name AS adjuster_name, specialization,
       count(claim_id) AS cases_handled,
       count(*) FILTER (status = 'Approved') AS approved,
       count(*) FILTER (status = 'Rejected') AS rejected,
       count(*) FILTER (status = 'Fraud Suspected') AS fraud_flagged,
       ((sum(resolution_date - claim_date) * 100 // nullif(count(resolution_date), 0)) * 0.01)::DECIMAL(22, 1)
           AS avg_resolution_days,
       sum(approved_amount)::DECIMAL(22, 2) AS total_approved_eur,
       ((approved * 10000 // nullif(cases_handled, 0)) * 0.01)::DECIMAL(22, 1) AS approval_rate_pct,
       dense_rank() OVER (ORDER BY sum(approved_amount) DESC NULLS LAST) AS payout_rank
FROM adjusters LEFT JOIN claims USING (adjuster_id)
GROUP BY adjuster_id, full_name, specialization
