-- uses: changes
SELECT
    entry_id, launch_id, sku_id, account_id, status, payment_status, validation_result, created_at, changed_at,
    event_id AS last_event_id,
    steps AS change_count
FROM changes
WHERE step = steps AND event_name <> 'REMOVE'
