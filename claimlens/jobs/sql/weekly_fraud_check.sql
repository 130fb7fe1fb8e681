WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-07 02:00:00', TIMESTAMP '2025-07-06 02:00:00', INTERVAL 7 DAY)) AS run_at
),
seen AS (
    SELECT run_at, policy_id, count(*) AS claim_count FROM runs JOIN claims ON claim_date < run_at::DATE GROUP BY ALL
),
scored AS (
    SELECT claim_id, claim_date, policy_id, run_at,
           (40 * high_amount::INT + 35 * (seen.claim_count >= 3)::INT + 25 * early_claim::INT)::DECIMAL(5, 2) AS risk_score,
           seen.claim_count
    FROM {{rule_scores}} JOIN seen USING (policy_id)
    WHERE is_open AND claim_date < run_at::DATE
)
FROM scored
WHERE risk_score > 50
QUALIFY run_at = min(run_at) OVER (PARTITION BY claim_id, claim_date)
