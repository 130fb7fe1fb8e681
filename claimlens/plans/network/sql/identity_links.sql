-- Every ordered pair of customers who share a phone number, or a name and date of birth.
WITH people AS (
    SELECT customer_id, dob, lower(trim(full_name, ' ')) AS name, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customers
)
SELECT here, there
FROM (
    SELECT a.customer_id AS here, b.customer_id AS there FROM people a JOIN people b USING (digits) WHERE length(digits) >= 7
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (dob, name)
)
WHERE here <> there
