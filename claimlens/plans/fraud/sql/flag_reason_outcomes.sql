SELECT reason, count(*) AS flag_count,
       count(*) FILTER (review_outcome = 'Confirmed Fraud') AS confirmed,
       count(*) FILTER (review_outcome = 'False Positive') AS false_positives,
       100 * confirmed / nullif(confirmed + false_positives, 0) AS confirmed_pct,
       avg(risk_score) AS avg_risk_score
FROM (
    SELECT DISTINCT flag_id, risk_score, review_outcome, lower(trim(piece, ' ')) AS reason
    FROM (SELECT *, unnest(string_split(flag_reason, ';')) AS piece FROM fraud_flags)
)
WHERE reason <> ''
GROUP BY reason
