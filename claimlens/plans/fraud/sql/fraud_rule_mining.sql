WITH RECURSIVE judged AS (
    SELECT claim_id, claim_date, label, unnest([
        'policy_type=' || policy_type,
        'claim_type=' || claim_type,
        CASE WHEN claim_amount > 0.7 * coverage_amount THEN 'high_amount' END,
        CASE WHEN claim_amount > 0.2 * coverage_amount THEN 'large_amount' END,
        CASE WHEN claim_date - start_date < 30 THEN 'early_claim' END,
        CASE WHEN claim_date - incident_date > 7 THEN 'late_report' END,
        CASE WHEN (SELECT count(*) FROM claims o WHERE o.policy_id = c.policy_id) >= 3 THEN 'many_claims' END,
        CASE WHEN EXISTS (FROM claims o WHERE o.policy_id = c.policy_id AND c.claim_date - o.claim_date BETWEEN 1 AND 60)
             THEN 'quick_repeat' END,
        CASE WHEN EXISTS (FROM claims o WHERE o.policy_id = c.policy_id AND o.claim_type = c.claim_type
                                          AND o.claim_date < c.claim_date) THEN 'repeat_type' END
    ]) AS condition
    FROM claims c JOIN policies USING (policy_id) JOIN {{verdicts}} USING (claim_id)
    WHERE label IS NOT NULL
),
met AS (
    SELECT DISTINCT claim_id, claim_date, label, []::VARCHAR[] AS conditions FROM judged
    UNION ALL
    SELECT claim_id, claim_date, label, list_append(conditions, condition)
    FROM met JOIN judged USING (claim_id, claim_date, label)
    WHERE condition > coalesce(conditions[-1], '')
),
rules AS (
    SELECT conditions, count(*) FILTER (NOT held_out) AS matched, count(*) FILTER (NOT held_out AND label = 1) AS confirmed,
           count(*) FILTER (held_out) AS held_out_matched, count(*) FILTER (held_out AND label = 1) AS held_out_confirmed
    FROM (SELECT *, claim_date >= DATE '2024-07-01' AS held_out FROM met)
    GROUP BY conditions
)
SELECT array_to_string(conditions, '; ') AS rule, matched, confirmed, 100 * confirmed / matched AS precision_pct,
       held_out_matched, held_out_confirmed
FROM rules r
WHERE len(conditions) > 0 AND matched > 0 AND 200 * matched >= (SELECT matched FROM rules WHERE len(conditions) = 0)
  AND NOT EXISTS (FROM rules part
                  WHERE len(part.conditions) < len(r.conditions) AND list_has_all(r.conditions, part.conditions)
                    AND part.confirmed * r.matched >= r.confirmed * part.matched)
