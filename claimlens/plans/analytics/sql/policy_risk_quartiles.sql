SELECT policy_id, policy_type, coverage_amount, premium_amount,
       claims AS num_claims, claimed AS total_claimed, approved AS total_approved,
       (((claimed * 10000000)::HUGEINT // nullif(coverage_amount * 100, 0)::HUGEINT) * 0.001)::DECIMAL(22, 2)
           AS claim_to_coverage_pct,
       ntile(4) OVER (
           ORDER BY (claimed * 100)::BIGINT / nullif(coverage_amount * 100, 0)::BIGINT DESC NULLS LAST, policy_id
       ) AS risk_quartile,
       ['HIGH RISK', 'MEDIUM RISK', 'LOW RISK', 'LOW RISK'][risk_quartile] AS risk_label
FROM {{policy_claim_totals}}
