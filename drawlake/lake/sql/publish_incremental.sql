WITH objects AS (
    SELECT *, (SELECT count(*) FROM lake_records AS r WHERE r.object_id = o.object_id) AS records
    FROM lake_objects AS o
)
SELECT
    s.object_key,
    CASE
        WHEN contains(s.object_key, '_spark_metadata') THEN 'skip_metadata'
        WHEN contains(s.object_key, 'year=__HIVE_DEFAULT_PARTITION__/') THEN 'skip_undated'
        WHEN p.object_id IS NULL THEN 'copy_new'
        WHEN s.size_bytes <> p.size_bytes OR s.modified_at > p.modified_at THEN 'copy_changed'
        ELSE 'unchanged'
    END AS action,
    CASE WHEN action LIKE 'copy%' THEN s.size_bytes ELSE 0 END AS copied_bytes,
    CASE WHEN action LIKE 'copy%' THEN s.records ELSE p.records END AS published_records
FROM objects AS s
LEFT JOIN objects AS p ON p.object_key = s.object_key AND p.lake_zone = 'published'
WHERE s.lake_zone = 'staging' AND regexp_matches(s.object_key, '^(launch-entries|waf-entry/data)/')
