WITH named (table_name, record_id, is_stored, referring_rows) AS (
    SELECT 'customers', customer_id, customer_id IN (SELECT customer_id FROM customers),
           (SELECT count(*) FROM policies WHERE customer_id = request.customer_id)
    FROM delete_requests request
    UNION
    SELECT 'policies', policy_id, policy_id IN (SELECT policy_id FROM policies),
           (SELECT count(*) FROM claims WHERE policy_id = request.policy_id)
    FROM delete_requests request
    UNION
    SELECT 'adjusters', adjuster_id, adjuster_id IN (SELECT adjuster_id FROM adjusters),
           (SELECT count(*) FROM claims WHERE adjuster_id = request.adjuster_id)
    FROM delete_requests request
)
SELECT table_name, record_id,
       CASE WHEN NOT is_stored THEN 'not_found' WHEN referring_rows > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       referring_rows
FROM named
WHERE record_id IS NOT NULL
