WITH merged AS {{claim_change_merge}}
SELECT customer_id,
       stale.lifetime_approved_eur AS old_lifetime_approved_eur, rebuilt.lifetime_approved_eur AS new_lifetime_approved_eur,
       stale.fraud_flags_count AS old_fraud_flags_count, rebuilt.fraud_flags_count AS new_fraud_flags_count
FROM {{customer_360}} stale
JOIN (WITH claims AS (FROM merged) FROM {{customer_360}}) rebuilt USING (customer_id)
WHERE old_lifetime_approved_eur IS DISTINCT FROM new_lifetime_approved_eur OR old_fraud_flags_count <> new_fraud_flags_count
