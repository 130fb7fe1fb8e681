WITH spans AS (
    SELECT claim_type, claim_amount, claim_date AS opens,
           if(resolution_date IS NULL, DATE '9999-12-31' + 1, greatest(claim_date, resolution_date)) AS closes
    FROM claims
),
calendar AS (
    SELECT claim_type, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT DISTINCT claim_type, min(opens) OVER () AS first_day, max(opens) OVER () AS last_day FROM spans)
)
SELECT calendar.claim_type, calendar_date,
       count(*) FILTER (opens = calendar_date) AS opened, count(*) FILTER (closes = calendar_date) AS closed,
       count(*) FILTER (closes > calendar_date) AS open_claims,
       coalesce(sum(claim_amount) FILTER (closes > calendar_date), 0)::DECIMAL(22, 2) AS open_claimed_eur
FROM calendar LEFT JOIN spans ON spans.claim_type = calendar.claim_type AND calendar_date BETWEEN opens AND closes
GROUP BY ALL
