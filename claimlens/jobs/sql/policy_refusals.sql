-- Each policy with the reason for refusing claims on it, if there is one.
SELECT policy_id, true AS is_known,
       CASE status WHEN 'Expired' THEN 'Cannot file claim on an expired policy.'
                   WHEN 'Cancelled' THEN 'Cannot file claim on a cancelled policy.' END AS refusal
FROM policies
