WITH held (table_name, record_id, column_name, value) AS (
    SELECT 'customers', customer_id, 'email', strip_accents(lower(trim(email, ' '))) FROM customers
    UNION ALL
    SELECT DISTINCT 'customer_signups', signup_id, 'email', strip_accents(lower(trim(email, ' '))) FROM customer_signups
    UNION ALL
    SELECT 'claims', claim_id, 'claim_id', claim_id::VARCHAR FROM claims
    UNION ALL
    SELECT DISTINCT 'claim_submissions', submission_id, 'claim_id', claim_id::VARCHAR FROM claim_submissions
)
SELECT DISTINCT table_name, record_id, column_name, count(*) OVER same AS holders,
       count(*) FILTER (table_name IN ('customers', 'claims')) OVER same AS stored_holders
FROM held
WHERE value <> ''
WINDOW same AS (PARTITION BY column_name, value)
QUALIFY holders > 1
