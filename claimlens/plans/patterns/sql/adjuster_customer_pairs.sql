SELECT adjuster_id, customer_id, count(*) AS decisions, count(*) FILTER (claims.status = 'Approved') AS approved,
       100 * approved / decisions AS pair_rate_pct,
       100 * (sum(approved) OVER caseload - approved) / nullif(sum(decisions) OVER caseload - decisions, 0) AS others_rate_pct,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS approved_eur
FROM claims JOIN policies USING (policy_id) JOIN adjusters USING (adjuster_id)
WHERE claims.status IN ('Approved', 'Rejected')
GROUP BY adjuster_id, customer_id
WINDOW caseload AS (PARTITION BY adjuster_id)
QUALIFY decisions >= 3
