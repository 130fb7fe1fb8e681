WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY flag_id) AS reviews
    FROM (SELECT DISTINCT * FROM flag_reviews WHERE review_outcome IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY flag_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT flag_id, claim_id, risk_score, latest.reviewed_by, latest.review_outcome, reviews AS reviews_seen
FROM fraud_flags JOIN latest USING (flag_id)
UNION ALL
SELECT flag_id, claim_id, risk_score, reviewed_by, review_outcome, 0 FROM fraud_flags ANTI JOIN latest USING (flag_id)
