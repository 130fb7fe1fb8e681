WITH points AS (
    SELECT customer_id, full_name, total_claims, highest_risk_score, lifetime_claimed_eur
    FROM {{customer_360}}
    WHERE highest_risk_score IS NOT NULL
),
line AS (
    SELECT regr_slope(highest_risk_score, total_claims) AS slope,
           regr_intercept(highest_risk_score, total_claims) AS intercept
    FROM points
    HAVING count(DISTINCT total_claims) > 1
)
SELECT *, intercept + slope * total_claims AS trend_score FROM points LEFT JOIN line ON true
