-- uses: change_records, images, log_lines
SELECT
    *,
    sum(record_count) OVER (PARTITION BY table_name, partition_date ORDER BY days_late)
        / sum(record_count) OVER (PARTITION BY table_name, partition_date) AS complete_share
FROM (
    SELECT
        table_name,
        partition_date,
        (arrived_at::DATE - partition_date)::INTEGER AS days_late,
        count(*) AS record_count
    FROM (
        SELECT 'launch_entries' AS table_name, created_at::DATE AS partition_date, arrived_at
        FROM change_records
        JOIN images USING (sequence_number)
        WHERE side = 'new'
        UNION ALL
        SELECT 'waf_entries', written_date, arrived_at FROM log_lines WHERE is_entry
    )
    WHERE partition_date IS NOT NULL
    GROUP BY ALL
)
