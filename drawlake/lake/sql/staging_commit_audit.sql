-- uses: data_files, committed_keys
SELECT
    object_key,
    CASE
        WHEN object_id IS NULL THEN 'missing'
        WHEN committed_keys.object_key IS NULL THEN 'orphan'
        ELSE 'committed'
    END AS state,
    row_count AS staged_rows,
    object_key IN (SELECT object_key FROM lake_objects WHERE lake_zone = 'published') AS is_published
FROM (FROM data_files WHERE lake_zone = 'staging')
FULL JOIN committed_keys USING (object_key)
