WITH durations AS (
    SELECT claim_type, coalesce(resolution_date <= DATE '2025-07-01', false) AS is_resolved,
           if(is_resolved, resolution_date, DATE '2025-07-01') - claim_date AS duration_days
    FROM claims
    WHERE claim_date <= DATE '2025-07-01' AND coalesce(resolution_date >= claim_date, true)
),
steps AS (
    SELECT DISTINCT claim_type, duration_days,
           count(*) OVER (PARTITION BY claim_type ORDER BY duration_days DESC) AS at_risk,
           count(*) FILTER (is_resolved) OVER (PARTITION BY claim_type, duration_days) AS resolved
    FROM durations
)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY claim_type ORDER BY duration_days) AS share_open
FROM steps
WHERE resolved > 0
