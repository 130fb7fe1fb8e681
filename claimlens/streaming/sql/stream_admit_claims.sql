SELECT DISTINCT submission_id, claim_id, policy_id, is_known IS TRUE AND refusal IS NULL AS accepted,
       if(is_known, refusal, 'Unknown policy.') AS reject_reason
FROM claim_submissions LEFT JOIN {{policy_refusals}} USING (policy_id)
