SELECT claim_id, claim_date, finding, policy_id, claim_amount, days_off
FROM (
    SELECT claim_id, claim_date, policy_id, claim_amount,
           unnest(['incident_before_start', 'incident_after_end', 'filed_before_incident', 'resolved_before_filing']) AS finding,
           unnest([start_date - incident_date, incident_date - end_date, incident_date - claim_date,
                   claim_date - resolution_date]) AS days_off
    FROM claims LEFT JOIN policies USING (policy_id)
)
WHERE days_off > 0
