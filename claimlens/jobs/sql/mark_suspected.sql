SELECT claims.* REPLACE (coalesce(new_status, status) AS status)
FROM claims LEFT JOIN {{run_fraud_check}} USING (claim_id, claim_date)
