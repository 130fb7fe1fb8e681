SELECT reviewed_by, full_name AS reviewer_name, count(*) AS flag_count,
       count(*) FILTER (review_outcome = 'Confirmed Fraud') AS confirmed,
       count(*) FILTER (review_outcome = 'False Positive') AS false_positives,
       flag_count - confirmed - false_positives AS undecided,
       100 * confirmed / nullif(confirmed + false_positives, 0) AS confirmed_pct,
       count(*) FILTER (own_claim) AS self_reviewed
FROM (
    SELECT *, EXISTS (FROM claims WHERE claims.claim_id = fraud_flags.claim_id AND adjuster_id = reviewed_by) AS own_claim
    FROM fraud_flags
    WHERE reviewed_by IS NOT NULL
)
LEFT JOIN adjusters ON adjuster_id = reviewed_by
GROUP BY reviewed_by, full_name
