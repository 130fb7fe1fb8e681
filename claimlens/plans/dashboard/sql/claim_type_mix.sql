SELECT strftime(claim_date, '%Y-%m') AS month,
       count(*) FILTER (claim_type = 'Theft') AS theft,
       count(*) FILTER (claim_type = 'Accident') AS accident,
       count(*) FILTER (claim_type = 'Medical') AS medical,
       count(*) FILTER (claim_type = 'Natural Disaster') AS natural_disaster,
       count(*) FILTER (claim_type = 'Fire') AS fire,
       count(*) FILTER (claim_type = 'Other') AS other
FROM claims
GROUP BY ALL
