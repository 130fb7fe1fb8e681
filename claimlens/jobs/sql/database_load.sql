WITH judged_customers AS (
    SELECT customer_id, (length(full_name) > 100 OR gender NOT IN ('M', 'F', 'Other') OR length(city) > 80
        OR length(state) > 50 OR length(email) > 120 OR length(phone) > 20) IS TRUE AS invalid
    FROM customers
),
judged_adjusters AS (
    SELECT adjuster_id, (length(full_name) > 100 OR length(region) > 50
        OR specialization NOT IN ('Auto', 'Home', 'Health', 'Life', 'General')) IS TRUE AS invalid
    FROM adjusters
),
judged_policies AS (
    SELECT policy_id, premium_amount AS amount,
           (policy_type NOT IN ('Auto', 'Home', 'Health', 'Life')
               OR status NOT IN ('Active', 'Expired', 'Cancelled')) IS TRUE AS invalid,
           customer_id NOT IN (SELECT customer_id FROM judged_customers c WHERE NOT c.invalid) AS orphan
    FROM policies
),
judged (table_name, invalid, orphan, amount) AS (
    SELECT 'customers', invalid, false, NULL FROM judged_customers
    UNION ALL SELECT 'adjusters', invalid, false, NULL FROM judged_adjusters
    UNION ALL SELECT 'policies', invalid, orphan, amount FROM judged_policies
    UNION ALL
    SELECT 'claims',
           (claim_type NOT IN ('Theft', 'Accident', 'Medical', 'Natural Disaster', 'Fire', 'Other')
               OR strlen(description) > 65535
               OR status NOT IN ('Pending', 'Under Review', 'Approved', 'Rejected', 'Fraud Suspected')) IS TRUE,
           policy_id NOT IN (SELECT policy_id FROM judged_policies WHERE NOT invalid AND NOT orphan)
               OR (adjuster_id IS NOT NULL AND adjuster_id NOT IN (SELECT adjuster_id FROM judged_adjusters WHERE NOT invalid)),
           claim_amount
    FROM claims
    UNION ALL
    SELECT 'fraud_flags', (length(flag_reason) > 255
        OR review_outcome NOT IN ('Confirmed Fraud', 'False Positive', 'Under Review')) IS TRUE, false, NULL
    FROM fraud_flags
    UNION ALL
    SELECT 'audit_log', (length(table_name) > 50 OR action NOT IN ('INSERT', 'UPDATE', 'DELETE')
        OR length(changed_by) > 100) IS TRUE, false, NULL
    FROM audit_log
)
SELECT table_name, count(invalid) AS rows_read, count(*) FILTER (NOT invalid AND NOT orphan) AS rows_loaded,
       count(*) FILTER (invalid) AS rows_invalid, count(*) FILTER (NOT invalid AND orphan) AS rows_orphan,
       (sum(amount) FILTER (NOT invalid AND NOT orphan))::DECIMAL(22, 2) AS amount_loaded
FROM (SELECT unnest(['customers', 'policies', 'adjusters', 'claims', 'fraud_flags', 'audit_log']) AS table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
