-- uses: change_records, images
WITH declared AS (
    SELECT
        attribute,
        CASE
            WHEN attribute LIKE '%Timestamp' OR attribute IN ('ttl', 'rank', 'sort') THEN 'N'
            WHEN attribute IN ('postpayRetry', 'reentryPermitted') THEN 'BOOL'
            ELSE 'S'
        END AS declared_tag
    FROM (
        SELECT DISTINCT unnest(json_keys(to_json(plain)) || ['shipping', 'totals', 'validationSummary']) AS attribute
        FROM images
    )
),
seen AS (
    SELECT arrived_at, member.key AS attribute, unnest(json_keys(member.value)) AS tag
    FROM change_records, json_each(new_image) AS member
)
SELECT
    attribute,
    tag,
    CASE
        WHEN declared_tag IS NULL THEN 'undeclared'
        WHEN tag = declared_tag THEN 'declared'
        WHEN tag = 'NULL' THEN 'null_tag'
        ELSE 'other_tag'
    END AS state,
    count(*) AS record_count,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM seen
LEFT JOIN declared USING (attribute)
GROUP BY ALL
