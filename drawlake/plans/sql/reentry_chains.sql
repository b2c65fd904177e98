-- uses: submissions, entries
WITH RECURSIVE parents AS (
    SELECT entry_id, CASE WHEN claim IN (SELECT entry_id FROM entries) THEN claim END AS parent_id
    FROM (
        SELECT entry_id, min(body ->> '$.previousEntryId') AS claim
        FROM entries
        LEFT JOIN submissions USING (checkout_id)
        GROUP BY ALL
    )
),
ancestors (entry_id, ancestor, above) AS (
    SELECT entry_id, entry_id, parent_id FROM parents
    UNION
    SELECT ancestors.entry_id, parents.entry_id, parents.parent_id
    FROM ancestors
    JOIN parents ON parents.entry_id = ancestors.above
)
SELECT
    entry_id,
    parent_id,
    max(ancestor) FILTER (above IS NULL) AS root_id,
    CASE WHEN root_id IS NOT NULL THEN (count(*) - 1)::INTEGER END AS depth,
    root_id IS NULL AS loops
FROM parents
JOIN ancestors USING (entry_id)
GROUP BY entry_id, parent_id
