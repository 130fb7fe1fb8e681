WITH gaps AS (
    SELECT claims.*, customer_id, claim_date - lag(claim_date) OVER (PARTITION BY customer_id ORDER BY claim_date) AS gap
    FROM claims JOIN policies USING (policy_id)
),
numbered AS (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY customer_id ORDER BY claim_date) AS burst FROM gaps)
SELECT customer_id, min(claim_date) AS first_date, max(claim_date) AS last_date, count(*) AS claim_count,
       count(DISTINCT policy_id) AS policy_count, sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       count(*) FILTER (status = 'Fraud Suspected') AS fraud_cases
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 3
