WITH judged AS (
    SELECT record_id AS application_id, field, coalesce(
        fault, if(field['customer_id']::BIGINT IN (SELECT customer_id FROM customers), 'inserted', 'unknown_customer')
    ) AS outcome
    FROM {{parsed_messages}}
    WHERE table_name = 'policy_applications'
),
inserted AS (
    SELECT application_id,
           (SELECT greatest(max(policy_id), 0) FROM policies) + row_number() OVER (ORDER BY application_id) AS policy_id,
           field['customer_id']::BIGINT AS customer_id, field['policy_type'] AS policy_type,
           field['start_date']::DATE AS start_date, field['end_date']::DATE AS end_date,
           field['premium_amount']::DECIMAL(10, 2) AS premium_amount,
           field['coverage_amount']::DECIMAL(12, 2) AS coverage_amount, field['status'] AS status,
           TIMESTAMP '2025-10-01' AS created_at
    FROM judged
    WHERE outcome = 'inserted'
)
FROM (SELECT application_id, outcome FROM judged) LEFT JOIN inserted USING (application_id)
