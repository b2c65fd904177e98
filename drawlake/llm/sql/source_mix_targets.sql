-- Each document's size, with the size and target of its source, if sources weigh 1, 2, 3 in turn.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER fuller - source_size))
        / (sum(weight) OVER () - sum(weight) OVER fuller + weight) AS level
    FROM sources WINDOW fuller AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
