-- uses: changes
WITH boundaries AS (
    FROM changes
    WINDOW ordered AS (PARTITION BY entry_id ORDER BY step)
    QUALIFY step = 1
        OR 'REMOVE' IN (event_name, lag(event_name) OVER ordered)
        OR status IS DISTINCT FROM lag(status) OVER ordered
        OR payment_status IS DISTINCT FROM lag(payment_status) OVER ordered
)
SELECT
    entry_id,
    (count(*) FILTER (event_name <> 'REMOVE') OVER ordered)::INTEGER AS version_no,
    status,
    payment_status,
    changed_at AS valid_from,
    lead(changed_at) OVER ordered AS valid_to,
    lead(if(event_name = 'REMOVE', 'remove', 'change')) OVER ordered AS ended_by
FROM boundaries
WINDOW ordered AS (PARTITION BY entry_id ORDER BY step)
QUALIFY event_name <> 'REMOVE'
