WITH tried AS (
    SELECT coverage_pct::BIGINT AS coverage_pct, min_claims::BIGINT AS min_claims, early_days::BIGINT AS early_days,
           claim_amount, risk_score > 50 AS by_default,
           (claim_amount * 100 > coverage_amount * coverage_pct)::INT + (claim_count >= min_claims)::INT
               + (claim_date - start_date < early_days)::INT >= 2 AS by_setting
    FROM unnest([50, 60, 70, 80]) a (coverage_pct)
    JOIN unnest([2, 3, 4]) b (min_claims) ON true
    JOIN unnest([30, 60, 90]) c (early_days) ON true
    LEFT JOIN (FROM {{rule_scores}} JOIN (SELECT policy_id, start_date FROM policies) USING (policy_id)) ON is_open
)
SELECT coverage_pct, min_claims, early_days, count(*) FILTER (by_setting) AS flagged,
       coalesce(sum(claim_amount) FILTER (by_setting), 0)::DECIMAL(22, 2) AS flagged_eur,
       count(*) FILTER (by_setting AND NOT by_default) AS added,
       count(*) FILTER (by_default AND NOT by_setting) AS dropped
FROM tried
GROUP BY ALL
