SELECT policy_id, window_start, window_start + INTERVAL 7 DAY AS window_end, count(DISTINCT claim_id) AS claim_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
    SELECT *, unnest(generate_series((sent_at::DATE - 6)::TIMESTAMP, sent_at, INTERVAL 1 DAY)) AS window_start
    FROM claim_submissions
    WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL
)
GROUP BY policy_id, window_start
HAVING claim_count >= 3
