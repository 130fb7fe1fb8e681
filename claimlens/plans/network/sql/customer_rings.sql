WITH RECURSIVE links AS MATERIALIZED {{identity_links}},
reach (start, customer_id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT start, there FROM reach JOIN links ON here = customer_id
),
members AS (SELECT customer_id, min(start) AS ring_id FROM reach GROUP BY customer_id)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size, (sum(total_claims) OVER ring)::BIGINT AS ring_claims,
       (sum(fraud_cases) OVER ring)::BIGINT AS ring_fraud_cases,
       (sum(claimed_eur) OVER ring)::DECIMAL(22, 2) AS ring_claimed_eur
FROM members JOIN {{customer_loss_ratio}} USING (customer_id)
WINDOW ring AS (PARTITION BY ring_id)
