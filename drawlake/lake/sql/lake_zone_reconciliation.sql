-- uses: data_files
WITH copies AS (
    SELECT
        folder,
        count(*) FILTER (lake_zone = 'staging') AS staged,
        count(*) FILTER (lake_zone = 'published') AS published
    FROM data_files
    JOIN lake_records USING (object_id)
    WHERE record_no > 0
    GROUP BY folder, record_text
),
folders AS (
    SELECT
        folder,
        table_name,
        max(modified_at) FILTER (lake_zone = 'staging') AS last_staged_at,
        max(modified_at) FILTER (lake_zone = 'published') AS last_published_at
    FROM data_files
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT
    folder,
    table_name,
    coalesce(sum(staged), 0)::BIGINT AS staging_rows,
    coalesce(sum(published), 0)::BIGINT AS published_rows,
    sum(greatest(staged - published, 0))::BIGINT AS only_staging,
    sum(greatest(published - staged, 0))::BIGINT AS only_published,
    last_staged_at,
    last_published_at
FROM folders
LEFT JOIN copies USING (folder)
GROUP BY ALL
