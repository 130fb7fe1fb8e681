SELECT row_number() OVER (ORDER BY lifetime_claimed_eur DESC NULLS LAST, customer_id) AS place,
       customer_id, full_name, lifetime_claimed_eur
FROM {{customer_360}}
QUALIFY place <= 10
