WITH counted AS (
    SELECT claim_id, claim_date, status, claim_amount, approved_amount, count(flag_id) AS flag_count,
           count(*) FILTER (review_outcome = 'Confirmed Fraud') AS confirmed,
           count(*) FILTER (review_outcome = 'False Positive') AS cleared
    FROM claims LEFT JOIN fraud_flags USING (claim_id)
    GROUP BY ALL
)
SELECT claim_id, claim_date, finding, flag_count, claim_amount, approved_amount
FROM (
    SELECT 'suspected_without_flag' AS finding, * FROM counted WHERE status = 'Fraud Suspected' AND flag_count = 0
    UNION ALL
    SELECT 'cleared_but_suspected', * FROM counted WHERE status = 'Fraud Suspected' AND cleared > 0 AND cleared = flag_count
    UNION ALL
    SELECT 'confirmed_but_approved', * FROM counted WHERE status = 'Approved' AND confirmed > 0
    UNION ALL
    SELECT 'conflicting_reviews', * FROM counted WHERE confirmed > 0 AND cleared > 0
)
