-- uses: change_records
WITH RECURSIVE nodes (path, value) AS (
    SELECT []::TEXT[], doc FROM change_records
    UNION ALL
    SELECT list_append(nodes.path, member.key), member.value
    FROM nodes, json_each(nodes.value) AS member
    WHERE json_type(nodes.value) = 'OBJECT'
),
typed AS (
    SELECT
        path,
        CASE
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(kind) AS filled_count
    FROM (SELECT path, nullif(json_type(value), 'NULL') AS kind FROM nodes WHERE len(path) > 0)
    GROUP BY path
)
SELECT array_to_string(path, '.') AS path, inferred_type, filled_count
FROM typed
WHERE NOT EXISTS (
    FROM typed AS above
    WHERE above.inferred_type <> 'struct' AND above.path <> typed.path AND above.path = typed.path[:len(above.path)]
)
