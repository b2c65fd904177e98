-- uses: entries, launches
SELECT
    *,
    sum(entry_count) OVER (PARTITION BY launch_id ORDER BY offset_seconds)
        / sum(entry_count) OVER (PARTITION BY launch_id) AS cumulative_share
FROM (
    SELECT
        launch_id,
        floor((epoch_us(created_at) - epoch_us(opens_at)) / 1e7)::BIGINT * 10 AS offset_seconds,
        count(*) AS entry_count,
        count(*) FILTER (created_at < opens_at OR created_at >= closes_at) AS outside_count
    FROM entries
    JOIN launches USING (launch_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
