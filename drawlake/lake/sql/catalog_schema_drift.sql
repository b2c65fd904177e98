-- uses: data_files
WITH files AS (FROM data_files WHERE lake_zone = 'published' AND header IS NOT NULL),
found AS (
    SELECT object_id, generate_subscripts(header, 1) AS column_no, lower(unnest(header)) AS found_name FROM files
),
declared AS (
    SELECT object_id, column_no, lower(column_name) AS declared_name
    FROM files
    JOIN catalog_columns USING (table_name)
    WHERE NOT is_partition_key
)
SELECT
    table_name,
    column_no,
    found_name,
    declared_name,
    CASE WHEN found_name IS NULL THEN 'missing' WHEN declared_name IS NULL THEN 'extra' ELSE 'renamed' END AS kind,
    count(*) AS file_count,
    min(object_key) AS first_object_key
FROM found
FULL JOIN declared USING (object_id, column_no)
JOIN files USING (object_id)
WHERE found_name IS DISTINCT FROM declared_name
GROUP BY ALL
