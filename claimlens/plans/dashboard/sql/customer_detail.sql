SELECT customer_id, full_name, city, total_policies, total_claims, lifetime_claimed_eur, fraud_flags_count,
       customer_risk_tier
FROM {{customer_360}}
WHERE customer_id IN (SELECT customer_id FROM {{investigation_queue}} WHERE review_outcome = 'Confirmed Fraud')
