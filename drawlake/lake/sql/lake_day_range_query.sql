-- uses: published_rows
SELECT launch_id, status, count(*) AS entry_count, sum(row_count)::BIGINT AS row_count
FROM (
    SELECT cells[9] AS launch_id, cells[26] AS status, count(*) OVER (PARTITION BY cells[49]) AS row_count
    FROM published_rows
    WHERE table_name = 'launch_entries'
        AND try_cast(year || '-' || month || '-' || day AS DATE) BETWEEN '2024-11-28' AND '2024-12-03'
        AND cells[49] IS NOT NULL
        AND regexp_full_match(cells[48], '[0-9]{1,14}')
    QUALIFY row_number() OVER (
        PARTITION BY cells[49]
        ORDER BY cells[48]::BIGINT DESC, cells[46] DESC, cells[45] DESC, cells[26] DESC, cells[9] DESC
    ) = 1
)
GROUP BY ALL
