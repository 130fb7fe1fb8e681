-- Every field of every signup, application and submission: the text of its stored value, and the rule it breaks.
WITH fields (table_name, column_name, place, required, kind, size, domain, fallback) AS (
    VALUES ('customer_signups', 'full_name', 1, true, 'chars', 100, NULL, NULL),
           ('customer_signups', 'dob', 2, true, 'date', NULL, NULL, NULL),
           ('customer_signups', 'gender', 3, false, 'domain', NULL, ['M', 'F', 'Other'], NULL),
           ('customer_signups', 'city', 4, false, 'chars', 80, NULL, NULL),
           ('customer_signups', 'state', 5, false, 'chars', 50, NULL, NULL),
           ('customer_signups', 'email', 6, false, 'chars', 120, NULL, NULL),
           ('customer_signups', 'phone', 7, false, 'chars', 20, NULL, NULL),
           ('policy_applications', 'customer_id', NULL, true, 'id', NULL, NULL, NULL),
           ('policy_applications', 'policy_type', 1, true, 'domain', NULL, ['Auto', 'Home', 'Health', 'Life'], NULL),
           ('policy_applications', 'start_date', 2, true, 'date', NULL, NULL, NULL),
           ('policy_applications', 'end_date', 3, true, 'date', NULL, NULL, NULL),
           ('policy_applications', 'premium_amount', 4, true, 'amount', 8, NULL, NULL),
           ('policy_applications', 'coverage_amount', 5, true, 'amount', 10, NULL, NULL),
           ('policy_applications', 'status', 6, false, 'domain', NULL, ['Active', 'Expired', 'Cancelled'], 'Active'),
           ('claim_submissions', 'claim_id', NULL, true, 'id', NULL, NULL, NULL),
           ('claim_submissions', 'policy_id', NULL, true, 'id', NULL, NULL, NULL),
           ('claim_submissions', 'incident_date', NULL, true, 'date', NULL, NULL, NULL),
           ('claim_submissions', 'claim_date', NULL, true, 'date', NULL, NULL, NULL),
           ('claim_submissions', 'claim_amount', NULL, true, 'amount', 10, NULL, NULL),
           ('claim_submissions', 'approved_amount', NULL, false, 'amount', 10, NULL, '0'),
           ('claim_submissions', 'claim_type', NULL, true, 'domain', NULL,
               ['Theft', 'Accident', 'Medical', 'Natural Disaster', 'Fire', 'Other'], NULL),
           ('claim_submissions', 'description', NULL, false, 'bytes', 65535, NULL, NULL),
           ('claim_submissions', 'status', NULL, false, 'domain', NULL,
               ['Pending', 'Under Review', 'Approved', 'Rejected', 'Fraud Suspected'], 'Pending'),
           ('claim_submissions', 'resolution_date', NULL, false, 'date', NULL, NULL, NULL)
),
lines AS (
    SELECT DISTINCT *, string_split(csv_line, ',') AS parts, coalesce(len(parts) IN (5, 6), false) AS readable
    FROM policy_applications
),
objects AS (
    SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS body, coalesce(json_type(body) = 'OBJECT', false) AS readable
    FROM claim_submissions
),
given AS (
    SELECT fields.*, signup_id AS record_id, [full_name, dob, gender, city, state, email, phone][place] AS raw
    FROM (SELECT DISTINCT * FROM customer_signups) JOIN fields ON table_name = 'customer_signups'
    UNION ALL
    SELECT fields.*, application_id,
           CASE WHEN kind = 'id' THEN customer_id::VARCHAR WHEN place > len(parts) THEN fallback ELSE parts[place] END
    FROM lines JOIN fields ON table_name = 'policy_applications'
    WHERE readable
    UNION ALL
    SELECT fields.*, submission_id,
           CASE WHEN column_name = 'claim_id' THEN claim_id::VARCHAR WHEN column_name = 'policy_id' THEN policy_id::VARCHAR
                WHEN json_exists(body, '$.' || column_name) THEN json_extract_string(body, '$.' || column_name)
                ELSE fallback END
    FROM objects JOIN fields ON table_name = 'claim_submissions'
    WHERE readable
),
typed AS (
    SELECT *, nullif(trim(raw, ' '), '') AS text, regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
           CASE kind
               WHEN 'date' THEN
                   if(regexp_full_match(text, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'), TRY_CAST(text AS DATE)::VARCHAR, NULL)
               WHEN 'amount' THEN
                   if(is_number AND abs(TRY_CAST(text AS DECIMAL(18, 2))) < 10 ** size,
                      TRY_CAST(text AS DECIMAL(18, 2))::VARCHAR, NULL)
               WHEN 'domain' THEN [each FOR each IN domain IF lower(each) = lower(text) AND strlen(each) = strlen(text)][1]
               ELSE text
           END AS value
    FROM given
)
SELECT table_name, record_id, column_name, value,
       CASE WHEN text IS NULL THEN if(required, 'required', NULL)
            WHEN value IS NULL AND kind = 'domain' THEN 'domain'
            WHEN value IS NULL THEN if(kind = 'amount' AND is_number, 'range', 'format')
            WHEN (kind = 'chars' AND length(text) > size) OR (kind = 'bytes' AND strlen(text) > size) THEN 'length'
       END AS rule
FROM typed
UNION ALL
SELECT 'policy_applications', application_id, 'csv_line', NULL, 'malformed' FROM lines WHERE NOT readable
UNION ALL
SELECT 'claim_submissions', submission_id, 'payload', NULL, 'malformed' FROM objects WHERE NOT readable
