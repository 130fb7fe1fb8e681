WITH signups AS (
    SELECT record_id AS signup_id, field, fault, strip_accents(lower(field['email'])) AS address
    FROM {{parsed_messages}}
    WHERE table_name = 'customer_signups'
),
judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN address IN (SELECT strip_accents(lower(trim(email, ' '))) FROM customers) THEN 'email_taken'
        WHEN EXISTS (FROM signups rival WHERE rival.fault IS NULL AND rival.address = signups.address
                                          AND rival.signup_id < signups.signup_id) THEN 'email_taken'
        ELSE 'inserted' END) AS outcome
    FROM signups
),
inserted AS (
    SELECT signup_id,
           (SELECT greatest(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY signup_id) AS customer_id,
           field['full_name'] AS full_name, field['dob']::DATE AS dob, field['gender'] AS gender, field['email'] AS email,
           TIMESTAMP '2025-10-01' AS created_at
    FROM judged
    WHERE outcome = 'inserted'
)
FROM (SELECT signup_id, outcome FROM judged) LEFT JOIN inserted USING (signup_id)
