SELECT policy_type, 100 * sum(suspected) / greatest(sum(claims), 1) AS fraud_rate_pct
FROM {{policy_claim_totals}}
GROUP BY policy_type
