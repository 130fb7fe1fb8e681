WITH offered AS (
    SELECT 'customers' AS table_name, insert_id, full_name, email, TIMESTAMP '2025-10-01' AS created_at,
           strip_accents(lower(trim(email, ' '))) AS identity,
           full_name IS NULL OR dob IS NULL OR length(full_name) > 100 OR length(city) > 80 OR length(state) > 50
           OR length(email) > 120 OR lower(gender) NOT IN ('m', 'f', 'other') AS invalid,
           (SELECT max(customer_id) FROM customers) AS last_key
    FROM (SELECT DISTINCT * FROM new_customers)
    UNION ALL BY NAME
    SELECT 'adjusters' AS table_name, insert_id, full_name, true AS is_active, spelled AS specialization,
           full_name IS NULL OR length(full_name) > 100 OR length(region) > 50
           OR (new.specialization IS NOT NULL AND spelled IS NULL) AS invalid,
           (SELECT max(adjuster_id) FROM adjusters) AS last_key
    FROM (SELECT DISTINCT *,
                 [s FOR s IN ['Auto', 'Home', 'Health', 'Life', 'General'] IF lower(s) = lower(specialization)][1] AS spelled
          FROM new_adjusters) new
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, insert_id, claim_id, claim_date, amount AS claim_amount,
           0::DECIMAL(12, 2) AS approved_amount, spelled AS status, claim_id || ' ' || claim_date AS identity,
           claim_id IS NULL OR new.policy_id IS NULL OR incident_date IS NULL OR claim_date IS NULL OR amount IS NULL
           OR lower(coalesce(claim_type, '')) NOT IN ('theft', 'accident', 'medical', 'natural disaster', 'fire', 'other')
           OR (new.status IS NOT NULL AND spelled IS NULL) AS invalid,
           CASE WHEN p.status = 'Expired' THEN 'expired_policy'
                WHEN p.status = 'Cancelled' THEN 'cancelled_policy'
                WHEN p.policy_id IS NULL
                  OR (adjuster_id IS NOT NULL AND adjuster_id NOT IN (SELECT adjuster_id FROM adjusters))
                THEN 'unknown_reference' END AS refusal
    FROM (SELECT DISTINCT *, TRY_CAST(round(claim_amount, 2) AS DECIMAL(12, 2)) AS amount,
                 [s FOR s IN ['Pending', 'Under Review', 'Approved', 'Rejected', 'Fraud Suspected']
                  IF lower(s) = lower(status)][1] AS spelled
          FROM new_claims) new
    LEFT JOIN policies p ON p.policy_id = new.policy_id
    UNION ALL BY NAME
    SELECT 'fraud_flags' AS table_name, insert_id, claim_id, TRY_CAST(round(risk_score, 2) AS DECIMAL(5, 2)) AS risk_score,
           'Under Review' AS review_outcome, TIMESTAMP '2025-10-01' AS flagged_at,
           claim_id IS NULL OR length(flag_reason) > 255 OR abs(round(new.risk_score, 2)) >= 1000 AS invalid,
           (SELECT max(flag_id) FROM fraud_flags) AS last_key
    FROM (SELECT DISTINCT * FROM new_fraud_flags) new
),
taken AS (
    SELECT 'customers' AS table_name, strip_accents(lower(trim(email, ' '))) AS identity FROM customers
    UNION SELECT 'claims', claim_id || ' ' || claim_date FROM claims
),
screened AS (SELECT *, if(invalid, 'invalid', refusal) AS fault FROM offered),
judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN EXISTS (FROM taken WHERE taken.table_name = s.table_name AND taken.identity = s.identity)
          OR EXISTS (FROM screened rival WHERE rival.table_name = s.table_name AND rival.identity = s.identity
                                           AND rival.fault IS NULL AND rival.insert_id < s.insert_id)
        THEN 'duplicate' ELSE 'inserted' END) AS outcome
    FROM screened s
),
inserted AS (
    SELECT table_name, insert_id,
           if(table_name = 'claims', claim_id,
              greatest(last_key, 0) + row_number() OVER (PARTITION BY table_name ORDER BY insert_id)) AS record_id,
           full_name, email, specialization, is_active, claim_id, claim_date, claim_amount, approved_amount, status,
           risk_score, review_outcome, created_at, flagged_at
    FROM judged
    WHERE outcome = 'inserted'
)
FROM (SELECT table_name, insert_id, outcome FROM judged) LEFT JOIN inserted USING (table_name, insert_id)
