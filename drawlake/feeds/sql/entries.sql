-- Each key's last insert or update.
-- uses: changes
SELECT *, step = steps AS live
FROM changes
WHERE event_name <> 'REMOVE'
QUALIFY step = max(step) OVER (PARTITION BY entry_id)
