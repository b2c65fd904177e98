-- uses: entries
SELECT
    entry_id,
    launch_id,
    account_id,
    (row_number() OVER attempts)::INTEGER AS attempt_no,
    status,
    lag(entry_id) OVER attempts AS previous_entry_id,
    epoch_ms(created_at) - epoch_ms(lag(created_at) OVER attempts) AS gap_ms,
    coalesce(lag(plain.reentryPermitted) OVER attempts, false) AS permitted
FROM entries
WHERE launch_id IS NOT NULL AND account_id IS NOT NULL AND created_at IS NOT NULL
WINDOW attempts AS (PARTITION BY launch_id, account_id ORDER BY created_at, entry_id)
QUALIFY attempt_no >= 2
