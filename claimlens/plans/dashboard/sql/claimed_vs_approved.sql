SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claimed_eur, sum(approved_amount)::DECIMAL(22, 2) AS total_approved_eur
FROM claims
GROUP BY ALL
