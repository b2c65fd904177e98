-- uses: changes, items
WITH expected AS (
    FROM changes
    WHERE epoch_us(changed_at) <= (SELECT epoch_us(max(exported_at)) FROM entry_export)
    QUALIFY step = max(step) OVER (PARTITION BY entry_id)
)
SELECT
    entry_id,
    CASE
        WHEN event_name IS NULL THEN 'export_only'
        WHEN event_name = 'REMOVE' AND item IS NULL THEN 'removed'
        WHEN event_name = 'REMOVE' THEN 'removed_but_exported'
        WHEN item IS NULL THEN 'not_exported'
        WHEN [status, payment_status, shipping]
            IS DISTINCT FROM (item ->> ['$.status', '$.paymentStatus', '$.shipping'])
            THEN 'differs'
        ELSE 'equal'
    END AS outcome,
    CASE WHEN event_name <> 'REMOVE' THEN status END AS stream_status,
    item ->> '$.status' AS export_status
FROM expected
FULL JOIN items USING (entry_id)
