-- Each claim id's latest change, with its number of distinct changes.
SELECT *, count(*) OVER (PARTITION BY claim_id) AS changes
FROM (SELECT DISTINCT * FROM claim_changes)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, change_id DESC) = 1
