-- Each adjuster offers a seat per further claim. The lowest seats are taken, and dealt out adjuster by adjuster.
WITH open_claims AS (FROM claims WHERE status NOT IN ('Approved', 'Rejected', 'Fraud Suspected')),
staff AS (
    SELECT adjuster_id, specialization AS pool,
           (SELECT count(*) FROM open_claims c WHERE c.adjuster_id = a.adjuster_id) AS cases
    FROM adjusters a
    WHERE is_active
),
pooled AS (
    SELECT claim_id, claim_date, adjuster_id AS old_adjuster_id,
           CASE WHEN policy_type IN (SELECT pool FROM staff) THEN policy_type
                WHEN 'General' IN (SELECT pool FROM staff) THEN 'General' END AS pool
    FROM open_claims JOIN policies USING (policy_id) ANTI JOIN staff USING (adjuster_id)
),
seats AS (
    SELECT *, cases + unnest(range(demand)) AS level
    FROM staff JOIN (SELECT pool, count(*) AS demand FROM pooled GROUP BY pool) USING (pool)
),
taken AS (FROM seats QUALIFY row_number() OVER (PARTITION BY pool ORDER BY level, cases, adjuster_id) <= demand),
dealt AS (
    SELECT pool, row_number() OVER (PARTITION BY pool ORDER BY cases, adjuster_id) AS place,
           adjuster_id AS new_adjuster_id, cases + count(*) OVER (PARTITION BY adjuster_id) AS open_cases_after
    FROM taken
)
SELECT * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (PARTITION BY pool ORDER BY claim_id, claim_date) AS place FROM pooled)
LEFT JOIN dealt USING (pool, place)
