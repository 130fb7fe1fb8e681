WITH fraud AS (
    SELECT policy_type, year(claim_date) AS claim_year,
           coalesce(sum(claim_amount) FILTER (claims.status = 'Fraud Suspected'), 0)::DECIMAL(22, 2) AS suspected_eur,
           coalesce(sum(claim_amount) FILTER (label = 1), 0)::DECIMAL(22, 2) AS confirmed_eur
    FROM claims JOIN policies USING (policy_id) LEFT JOIN {{verdicts}} USING (claim_id)
    GROUP BY ALL
),
earned AS (
    SELECT fraud.*, coalesce(sum(
        premium_amount::DOUBLE / (end_date - start_date + 1)
        * greatest(least(end_date, make_date(claim_year, 12, 31)) - greatest(start_date, make_date(claim_year, 1, 1)) + 1, 0)
    ), 0) AS earned_premium_eur
    FROM fraud LEFT JOIN (FROM policies WHERE start_date <= end_date) USING (policy_type)
    GROUP BY ALL
)
SELECT policy_type, claim_year, earned_premium_eur, suspected_eur, confirmed_eur,
       100 * suspected_eur / nullif(earned_premium_eur, 0) AS suspected_pct,
       100 * confirmed_eur / nullif(earned_premium_eur, 0) AS confirmed_pct
FROM earned
