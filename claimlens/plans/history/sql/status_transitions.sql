SELECT old_status, new_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY old_status) AS share_of_old_status,
       avg(waited) AS mean_hours, median(waited) AS median_hours
FROM (
    SELECT *, if(previous_status = old_status, (epoch_us(changed_at) - epoch_us(previous_at)) / 3600e6, NULL) AS waited
    FROM {{status_entries}}
)
GROUP BY old_status, new_status
