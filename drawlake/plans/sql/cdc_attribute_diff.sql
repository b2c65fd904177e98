-- uses: changes, images
WITH attribute_values AS (
    FROM (
        SELECT sequence_number, COLUMNS(* EXCLUDE (sequence_number))::TEXT AS "\0"
        FROM (SELECT sequence_number, side, unnest(plain), shipping, totals, validationSummary FROM images)
    )
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (sequence_number, side))))
)
SELECT event_id, attribute, entry_id, changed_at, was.value AS old_value, now.value AS new_value
FROM changes
JOIN attribute_values AS was USING (sequence_number)
JOIN attribute_values AS now USING (sequence_number, attribute)
WHERE event_name = 'MODIFY' AND was.side = 'old' AND now.side = 'new' AND was.value IS DISTINCT FROM now.value
