-- The first arrival of each request.
-- uses: log_lines
SELECT
    field.request_traceid AS trace_id,
    requested_at,
    arrived_at,
    is_entry,
    nullif(field.real_client_ip, '') AS ip,
    nullif(user_header, '') AS account_id,
    nullif(umid, '') AS device,
    starts_with(field.status, '2') AS accepted,
    starts_with(field.status, '4') AS refused,
    body
FROM log_lines
WHERE trace_id <> '' AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY arrived_at, log_partition, log_offset) = 1
