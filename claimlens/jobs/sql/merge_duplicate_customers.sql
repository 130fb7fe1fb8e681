WITH persons AS (
    SELECT customer_id, min(customer_id) OVER person AS survivor_id, count(*) OVER person AS person_rows,
           coalesce(arg_max(email, customer_id) FILTER (trim(email, ' ') <> '') OVER person, email) AS email,
           coalesce(arg_max(phone, customer_id) FILTER (trim(phone, ' ') <> '') OVER person, phone) AS phone
    FROM (SELECT *, lower(trim(full_name, ' ')) AS name FROM customers)
    WINDOW person AS (PARTITION BY dob, name, if(name = '', customer_id, NULL))
)
SELECT customer_id, survivor_id, person_rows,
       (SELECT count(*) FROM policies WHERE policies.customer_id = c.customer_id) AS policies_before,
       (SELECT count(*) FROM policies JOIN persons holder USING (customer_id)
        WHERE holder.survivor_id = c.customer_id) AS policies_after,
       if(customer_id = survivor_id, email, NULL) AS email, if(customer_id = survivor_id, phone, NULL) AS phone
FROM persons c
