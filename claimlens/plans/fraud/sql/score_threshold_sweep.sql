WITH judged AS (
    SELECT risk_score, review_outcome = 'Confirmed Fraud' AS is_fraud
    FROM fraud_flags
    WHERE risk_score IS NOT NULL AND review_outcome IN ('Confirmed Fraud', 'False Positive')
)
SELECT DISTINCT risk_score AS threshold,
       count(*) FILTER (is_fraud) OVER from_here_up AS confirmed,
       count(*) FILTER (NOT is_fraud) OVER from_here_up AS false_positives,
       100 * confirmed / (confirmed + false_positives) AS precision_pct,
       100 * confirmed / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS recall_pct
FROM judged
WINDOW from_here_up AS (ORDER BY risk_score DESC)
