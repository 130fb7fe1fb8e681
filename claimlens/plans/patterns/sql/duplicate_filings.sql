SELECT claim_id, claim_date, customer_id, claim_amount,
       first_value(claim_id) OVER in_order AS original_claim_id,
       first_value(claim_date) OVER in_order AS original_claim_date,
       count(*) OVER loss AS filings,
       coalesce(approved_amount > 0, false) AND count(*) FILTER (approved_amount > 0) OVER in_order > 1 AS paid_again
FROM claims JOIN policies USING (policy_id)
WINDOW loss AS (PARTITION BY customer_id, incident_date, claim_type, claim_amount),
       in_order AS (PARTITION BY customer_id, incident_date, claim_type, claim_amount ORDER BY claim_date, claim_id)
QUALIFY row_number() OVER in_order > 1
