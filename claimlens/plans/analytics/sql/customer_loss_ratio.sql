SELECT customer_id, count(policy_id) AS total_policies, coalesce(sum(claims), 0)::BIGINT AS total_claims,
       coalesce(sum(premium_amount), 0)::DECIMAL(22, 2) AS premiums_eur,
       coalesce(sum(claimed), 0)::DECIMAL(22, 2) AS claimed_eur,
       coalesce(sum(approved), 0)::DECIMAL(22, 2) AS approved_eur,
       coalesce(sum(suspected), 0)::BIGINT AS fraud_cases,
       (((approved_eur * 10000000)::HUGEINT // nullif(premiums_eur * 100, 0)::HUGEINT) * 0.001)::DECIMAL(22, 2)
           AS loss_ratio_pct
FROM customers LEFT JOIN {{policy_claim_totals}} USING (customer_id)
GROUP BY customer_id
