SELECT claim_id, claim_date, policy_id, is_known IS TRUE AND refusal IS NULL AS accepted,
       if(is_known, refusal, 'Unknown policy.') AS reject_reason
FROM claims LEFT JOIN {{policy_refusals}} USING (policy_id)
