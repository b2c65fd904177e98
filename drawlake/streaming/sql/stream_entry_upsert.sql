-- uses: changes
SELECT
    entry_id,
    event_name = 'REMOVE' AS is_deleted,
    CASE WHEN NOT is_deleted THEN launch_id END AS launch_id,
    CASE WHEN NOT is_deleted THEN account_id END AS account_id,
    CASE WHEN NOT is_deleted THEN status END AS status,
    CASE WHEN NOT is_deleted THEN payment_status END AS payment_status,
    changed_at,
    event_id AS last_event_id
FROM changes
WHERE step = steps
