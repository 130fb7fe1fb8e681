SELECT customer_risk_tier, count(*) AS customer_count, sum(lifetime_claimed_eur)::DECIMAL(22, 2) AS lifetime_claimed_eur
FROM {{customer_360}}
GROUP BY customer_risk_tier
