WITH months AS (
    SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claims, (sum(claim_amount) * 100)::HUGEINT AS cents
    FROM claims
    GROUP BY ALL
)
SELECT month, claims AS claim_count, (cents * 0.01)::DECIMAL(22, 2) AS total_amount,
       ((cents * 10 // claims) * 0.001)::DECIMAL(22, 2) AS avg_amount,
       ((sum(claims) OVER recent * 100 // count(*) OVER recent) * 0.01)::DECIMAL(22, 1) AS rolling_3m_claim_count,
       ((sum(cents) OVER recent * 10 // count(*) OVER recent) * 0.001)::DECIMAL(22, 2) AS rolling_3m_total_eur
FROM months
WINDOW recent AS (ORDER BY month ROWS 2 PRECEDING)
