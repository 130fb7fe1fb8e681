WITH RECURSIVE payments AS (
    SELECT policy_type, date_trunc('quarter', incident_date)::DATE AS origin, approved_amount,
           date_diff('month', origin, date_trunc('quarter', resolution_date)) // 3 AS age
    FROM claims JOIN policies USING (policy_id)
    WHERE claims.status = 'Approved' AND approved_amount > 0
      AND resolution_date BETWEEN incident_date AND DATE '2025-06-30'
),
grid AS (
    SELECT policy_type, origin, unnest(range(date_diff('month', earliest, DATE '2025-07-01') // 3)) AS age
    FROM (SELECT DISTINCT policy_type, origin, min(origin) OVER (PARTITION BY policy_type) AS earliest FROM payments)
),
triangles AS (
    SELECT *, origin + to_months(3 * age::INT) < DATE '2025-07-01' AS observed,
           CASE WHEN observed THEN (
               SELECT coalesce(sum(approved_amount), 0) FROM payments p
               WHERE p.policy_type = grid.policy_type AND p.origin = grid.origin AND p.age <= grid.age
           ) END::DECIMAL(22, 2) AS paid_eur
    FROM grid
),
factors AS (
    SELECT policy_type, age, coalesce(sum(paid_eur)::DOUBLE / nullif(sum(earlier)::DOUBLE, 0), 1) AS factor
    FROM (SELECT *, lag(paid_eur) OVER (PARTITION BY policy_type, origin ORDER BY age) AS earlier FROM triangles)
    WHERE observed
    GROUP BY policy_type, age
),
cells AS (FROM triangles JOIN factors USING (policy_type, age)),
projected AS (
    SELECT *, paid_eur::DOUBLE AS projected_eur, paid_eur::DOUBLE AS last_paid FROM cells WHERE age = 0
    UNION ALL
    SELECT c.*, coalesce(c.paid_eur::DOUBLE, p.projected_eur * c.factor), coalesce(c.paid_eur::DOUBLE, p.last_paid)
    FROM projected p JOIN cells c ON c.policy_type = p.policy_type AND c.origin = p.origin AND c.age = p.age + 1
)
SELECT policy_type, origin, age, observed, paid_eur, factor, projected_eur,
       if(observed, NULL, projected_eur - last_paid) AS reserve_eur
FROM projected
