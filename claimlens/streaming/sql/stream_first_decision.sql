SELECT submission_id, sent.claim_id, sent_at, change_id, changed_at AS decided_at, status AS decision
FROM claim_submissions sent
LEFT JOIN claim_changes edit
    ON edit.claim_id = sent.claim_id AND status IN ('Approved', 'Rejected', 'Fraud Suspected')
    AND changed_at BETWEEN sent_at AND sent_at + INTERVAL 30 DAY
WHERE sent.claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY changed_at, change_id) = 1
