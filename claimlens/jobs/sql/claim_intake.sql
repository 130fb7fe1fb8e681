WITH screened AS (
    SELECT submission_id, claim_id, sent.policy_id, field, field['claim_date']::DATE AS filed, coalesce(fault, CASE
        WHEN policies.status = 'Expired' THEN 'expired_policy'
        WHEN policies.status = 'Cancelled' THEN 'cancelled_policy'
        WHEN policies.policy_id IS NULL THEN 'unknown_policy'
        WHEN adjuster_id IS NOT NULL AND adjuster_id NOT IN (SELECT adjuster_id FROM adjusters) THEN 'unknown_adjuster'
    END) AS refusal
    FROM (SELECT DISTINCT * FROM claim_submissions) sent
    JOIN {{parsed_messages}} ON table_name = 'claim_submissions' AND record_id = submission_id
    LEFT JOIN policies ON policies.policy_id = sent.policy_id
),
judged AS (
    SELECT *, coalesce(refusal, CASE
        WHEN EXISTS (FROM claims WHERE claims.claim_id = screened.claim_id AND claim_date = filed) THEN 'duplicate_key'
        WHEN row_number() OVER (PARTITION BY refusal, claim_id, filed ORDER BY submission_id) > 1 THEN 'duplicate_key'
        ELSE 'accepted' END) AS outcome
    FROM screened
),
accepted AS (
    SELECT submission_id, filed AS claim_date, field['claim_amount']::DECIMAL(12, 2) AS claim_amount,
           field['approved_amount']::DECIMAL(12, 2) AS approved_amount, field['claim_type'] AS claim_type,
           field['status'] AS status
    FROM judged
    WHERE outcome = 'accepted'
)
FROM (SELECT submission_id, outcome, claim_id, policy_id FROM judged) LEFT JOIN accepted USING (submission_id)
