-- uses: changes, images
SELECT
    event_name,
    was.plain.status AS from_status,
    changes.status AS to_status,
    count(*) AS change_count,
    count(DISTINCT entry_id) AS entry_count,
    count(*) / sum(count(*)) OVER (PARTITION BY was.plain.status) AS from_share,
    avg((epoch_ms(changed_at) - epoch_ms(if(event_name = 'REMOVE', was.created_at, changes.created_at))) / 1000)
        AS mean_age_seconds
FROM changes
LEFT JOIN images AS was ON was.sequence_number = changes.sequence_number AND was.side = 'old'
GROUP BY 1, 2, 3
