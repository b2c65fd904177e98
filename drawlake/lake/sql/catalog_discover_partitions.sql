-- uses: data_files
WITH present AS (
    SELECT folder, table_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM data_files
    WHERE lake_zone = 'published'
    GROUP BY ALL
)
SELECT
    folder,
    coalesce(present.table_name, known.table_name) AS table_name,
    nullif(regexp_extract_all(folder, 'year=([^/]*)', 1)[1], '__HIVE_DEFAULT_PARTITION__') AS year,
    nullif(regexp_extract_all(folder, 'month=([^/]*)', 1)[1], '__HIVE_DEFAULT_PARTITION__') AS month,
    nullif(regexp_extract_all(folder, 'day=([^/]*)', 1)[1], '__HIVE_DEFAULT_PARTITION__') AS day,
    CASE WHEN registered_at IS NULL THEN 'added' WHEN file_count IS NULL THEN 'vanished' ELSE 'known' END AS state,
    coalesce(file_count, 0) AS file_count,
    coalesce(total_bytes, 0) AS total_bytes
FROM present
FULL JOIN catalog_partitions AS known USING (folder)
