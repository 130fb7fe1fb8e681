SELECT rank() OVER (ORDER BY sum(risk_score) DESC NULLS LAST) AS risk_rank, customer_id, full_name, city,
       count(DISTINCT claim_id) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       sum(risk_score)::DECIMAL(22, 2) AS total_risk_score,
       max(risk_score) AS max_single_risk,
       (((sum(claim_amount) * 10000000)::HUGEINT // nullif(sum(sum(claim_amount)) OVER () * 100, 0)::HUGEINT)
           * 0.001)::DECIMAL(22, 2) AS pct_of_total
FROM {{customer_lines}}
WHERE claim_id IS NOT NULL
GROUP BY customer_id, full_name, city
