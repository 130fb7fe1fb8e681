SELECT dataset, row_count, amount::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'claims' AS dataset, count(*) AS row_count, sum(claim_amount) AS amount FROM claims
    UNION ALL SELECT 'policies', count(*), sum(premium_amount) FROM policies
    UNION ALL SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'executive_dashboard', count(*), sum(total_claimed_eur) FROM {{executive_dashboard}}
    UNION ALL SELECT 'investigation_queue', count(*), sum(claim_amount) FROM {{investigation_queue}}
    UNION ALL SELECT 'customer_360', count(*), sum(lifetime_claimed_eur) FROM {{customer_360}}
)
