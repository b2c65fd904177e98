-- uses: data_files, published_rows
WITH named AS (
    SELECT object_id, table_name, column_name, min(position) AS position
    FROM (
        SELECT object_id, table_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS position
        FROM data_files
        WHERE lake_zone = 'published'
    )
    WHERE column_name <> ''
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN count(value) > 0 AND count(try_cast(regexp_extract(value, '^-?[0-9]+$') AS BIGINT)) = count(value)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    min(position)::INTEGER AS first_position,
    count(DISTINCT object_id) AS file_count,
    count(value) AS value_count
FROM (
    SELECT named.*, nullif(trim(cells[position], ' '), '') AS value
    FROM named
    LEFT JOIN published_rows USING (object_id)
)
GROUP BY ALL
