-- uses: change_records, log_lines
WITH deliveries AS (
    SELECT 'changes' AS feed, event_id AS event, arrived_at, data AS payload
    FROM change_records
    WHERE event_id <> '' AND entry_id <> '' AND changed_at IS NOT NULL
        AND (event_name = 'REMOVE' OR event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL)
    UNION ALL
    SELECT 'requests', field.request_traceid, arrived_at, value
    FROM log_lines
    WHERE field.request_traceid <> '' AND requested_at IS NOT NULL
)
SELECT
    feed,
    earliest::DATE AS arrival_date,
    count(*) AS event_count,
    sum(copies)::BIGINT AS delivery_count,
    count(*) FILTER (copies > 1) AS repeated_events,
    count(*) FILTER (contents > 1) AS conflicting_events,
    max(date_sub('ms', earliest, latest)) AS longest_delay_ms
FROM (
    SELECT feed, min(arrived_at) AS earliest, max(arrived_at) AS latest, count(*) AS copies,
        count(DISTINCT payload) AS contents
    FROM deliveries
    GROUP BY feed, event
)
GROUP BY ALL
