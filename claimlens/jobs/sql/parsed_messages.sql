-- One row per signup, application and submission: its values by column name, and why it can't be read, if so.
SELECT table_name, record_id, map_from_entries(list((column_name, value))) AS field,
       CASE WHEN bool_or(rule = 'malformed') THEN 'malformed' WHEN count(rule) > 0 THEN 'invalid' END AS fault
FROM {{feed_values}}
GROUP BY table_name, record_id
