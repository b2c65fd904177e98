-- uses: changes, entries
SELECT
    entries.entry_id,
    entries.expires_at,
    removal.changed_at AS removed_at,
    CASE
        WHEN removed_at < entries.expires_at THEN 'removed_early'
        WHEN NOT live THEN 'expired'
        WHEN entries.expires_at < audit_time THEN 'overdue'
        ELSE 'pending'
    END AS state,
    epoch_ms(coalesce(removed_at, audit_time)) - epoch_ms(entries.expires_at) AS overrun_ms
FROM (SELECT max(changed_at) AS audit_time FROM changes), entries
LEFT JOIN changes AS removal
    ON removal.entry_id = entries.entry_id AND removal.step = removal.steps AND removal.event_name = 'REMOVE'
WHERE entries.expires_at IS NOT NULL
