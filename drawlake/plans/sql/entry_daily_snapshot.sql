-- uses: changes
SELECT
    snapshot_date,
    launch_id,
    status,
    count(*) AS entry_count,
    count(*) FILTER (changed_at::DATE = snapshot_date) AS changed_count
FROM (
    SELECT DATE '2024-12-18' + days.n::INTEGER AS snapshot_date, launch_id, status, changed_at, event_name
    FROM range(28) AS days (n), changes
    WHERE changed_at::DATE <= snapshot_date
    QUALIFY step = max(step) OVER (PARTITION BY days.n, entry_id)
)
WHERE event_name <> 'REMOVE'
GROUP BY ALL
