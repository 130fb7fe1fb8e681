WITH running AS (
    SELECT policy_id, coverage_amount, claim_id, claim_date, row_number() OVER timeline AS claim_number,
           coalesce(sum(approved_amount) OVER timeline, 0)::DECIMAL(22, 2) AS running_approved_eur,
           coalesce(sum(approved_amount) OVER (timeline ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)::DECIMAL(22, 2)
               AS approved_after_eur
    FROM claims JOIN policies USING (policy_id)
    WINDOW timeline AS (PARTITION BY policy_id ORDER BY claim_date, claim_id)
)
FROM running
WHERE running_approved_eur > coverage_amount
QUALIFY claim_number = min(claim_number) OVER (PARTITION BY policy_id)
