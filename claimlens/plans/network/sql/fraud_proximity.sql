WITH RECURSIVE links AS MATERIALIZED {{identity_links}},
reached (customer_id, hops, nearest_customer_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, customer_id
    FROM customers JOIN policies USING (customer_id) JOIN claims USING (policy_id) JOIN fraud_flags USING (claim_id)
    WHERE review_outcome = 'Confirmed Fraud'
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_customer_id)
    FROM reached JOIN links ON here = customer_id
    WHERE there NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY there
)
FROM reached
