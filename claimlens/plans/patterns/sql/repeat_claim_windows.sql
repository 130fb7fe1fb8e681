SELECT claim_id, claim_date, policy_id,
       count(*) OVER (timeline RANGE INTERVAL 60 DAY PRECEDING) AS claims_60d,
       count(*) OVER (timeline RANGE INTERVAL 548 DAY PRECEDING) AS claims_18m,
       (sum(claim_amount) OVER (timeline RANGE INTERVAL 365 DAY PRECEDING))::DECIMAL(22, 2) AS claimed_12m_eur,
       count(*) FILTER (claim_amount > coverage_amount * 0.2) OVER (timeline RANGE INTERVAL 365 DAY PRECEDING)
           AS large_claims_12m
FROM claims JOIN policies USING (policy_id)
WINDOW timeline AS (PARTITION BY policy_id ORDER BY claim_date)
