-- uses: submissions, changes
SELECT
    trace_id, event_id, submissions.checkout_id, requested_at, entry_id,
    epoch_ms(changed_at) - epoch_ms(requested_at) AS delay_ms
FROM submissions
LEFT JOIN changes
    ON changes.checkout_id = submissions.checkout_id
    AND event_name = 'INSERT'
    AND changed_at BETWEEN requested_at AND requested_at + INTERVAL 5 MINUTE
WHERE accepted AND submissions.checkout_id IS NOT NULL
