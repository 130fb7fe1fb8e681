SELECT claim_id, claim_date, policy_id, claim_amount, count(*) OVER earlier AS earlier_claims,
       avg(claim_amount) OVER earlier AS earlier_mean_eur,
       100 * (claim_amount - earlier_mean_eur) / earlier_mean_eur AS rise_pct
FROM claims
WINDOW earlier AS (PARTITION BY policy_id ORDER BY claim_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY sum(claim_amount) OVER earlier > 0 AND claim_amount * earlier_claims >= 3 * sum(claim_amount) OVER earlier
