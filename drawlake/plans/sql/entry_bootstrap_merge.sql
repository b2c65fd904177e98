-- uses: changes, items
SELECT * EXCLUDE (event_name)
FROM (
    SELECT
        entry_id, launch_id, account_id, status, payment_status,
        'stream' AS source, changed_at AS version_at, event_name
    FROM changes
    WHERE step = steps
    UNION ALL
    SELECT
        entry_id, item ->> '$.launchId', item ->> '$.upmId', item ->> '$.status', item ->> '$.paymentStatus',
        'export', exported_at, 'INSERT'
    FROM items
)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY version_at DESC, source DESC) = 1 AND event_name <> 'REMOVE'
