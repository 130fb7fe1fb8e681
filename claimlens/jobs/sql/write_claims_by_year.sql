SELECT claim_year, if(claim_year >= 2025, 'pFuture', 'p' || greatest(claim_year, 2021)) AS range_name,
       count(*) AS row_count, sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur,
       min(claim_date) AS first_date, max(claim_date) AS last_date,
       coalesce(sum(strlen(description)), 0)::BIGINT AS description_bytes
FROM (SELECT *, year(claim_date) AS claim_year FROM claims)
GROUP BY claim_year
