-- Every policy with the totals of its claims, 0 where there is nothing to add.
SELECT policies.*, count(claim_id) AS claims, count(*) FILTER (claims.status = 'Fraud Suspected') AS suspected,
       coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS claimed,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS approved
FROM policies LEFT JOIN claims USING (policy_id)
GROUP BY ALL
