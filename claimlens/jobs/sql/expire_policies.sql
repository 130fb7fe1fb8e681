WITH judged AS (
    SELECT *, coalesce(status = 'Active' AND end_date < DATE '2025-07-01', false) AS changed FROM policies
)
SELECT p.policy_id, customer_id, end_date, if(changed, 'Expired', p.status) AS status, changed,
       if(changed, count(c.claim_id), NULL) AS claims_after_end,
       if(changed, coalesce(sum(claim_amount), 0), NULL)::DECIMAL(22, 2) AS claimed_after_end_eur
FROM judged p LEFT JOIN claims c ON c.policy_id = p.policy_id AND claim_date > end_date
GROUP BY p.policy_id, customer_id, end_date, p.status, changed
