-- uses: data_files, committed_keys
WITH files AS (
    SELECT
        folder,
        year IS NOT NULL AND object_key IN (FROM committed_keys) AS kept,
        max(row_count) FILTER (lake_zone = 'staging') AS staged,
        max(row_count) FILTER (lake_zone = 'published') AS published
    FROM data_files
    GROUP BY object_key, folder, year
)
SELECT
    folder,
    coalesce(sum(published), 0)::BIGINT AS rows_before,
    coalesce(sum(coalesce(staged, published)) FILTER (kept), 0)::BIGINT AS rows_after,
    coalesce(sum(published) FILTER (NOT kept), 0)::BIGINT AS rows_withdrawn,
    coalesce(sum(staged) FILTER (kept AND published IS NULL), 0)::BIGINT AS rows_new
FROM files
GROUP BY folder
