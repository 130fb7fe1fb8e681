WITH RECURSIVE handled AS (
    SELECT customer_id, adjuster_id, coalesce(label, 0) AS label
    FROM claims JOIN policies USING (policy_id) JOIN adjusters USING (adjuster_id) LEFT JOIN {{verdicts}} USING (claim_id)
),
edges AS MATERIALIZED (
    SELECT 'customer' AS own_type, customer_id AS own_id, max(label) OVER (PARTITION BY customer_id) AS own_prior,
           'adjuster' AS node_type, adjuster_id AS node_id
    FROM handled
    UNION ALL
    SELECT 'adjuster', adjuster_id, 0, 'customer', customer_id FROM handled
),
scores (step, node_type, node_id, prior, score) AS (
    SELECT DISTINCT 0, own_type, own_id, own_prior, own_prior::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, own_type, own_id, own_prior, own_prior / 2 + avg(score) / 2
    FROM scores JOIN edges USING (node_type, node_id)
    WHERE step < 10
    GROUP BY step, own_type, own_id, own_prior
)
SELECT node_type, node_id, prior, score FROM scores WHERE step = 10
