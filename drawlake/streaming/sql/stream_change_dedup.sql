-- uses: changes
SELECT event_id, entry_id, event_name, changed_at, status FROM changes
