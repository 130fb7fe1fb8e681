WITH levels AS (
    SELECT risk_score, count(*) FILTER (label = 1) AS confirmed, count(*) FILTER (label = 0) AS cleared,
           count(*) FILTER (label IS NULL) AS unjudged
    FROM {{rule_scores}} LEFT JOIN {{verdicts}} USING (claim_id)
    GROUP BY risk_score
)
SELECT levels.*,
       100 * sum(alerts.confirmed) / nullif(sum(alerts.confirmed + alerts.cleared), 0) AS precision_pct,
       100 * sum(alerts.confirmed) / (SELECT nullif(sum(confirmed), 0) FROM levels) AS recall_pct
FROM levels JOIN levels alerts ON alerts.risk_score >= levels.risk_score
GROUP BY levels.risk_score, levels.confirmed, levels.cleared, levels.unjudged
