-- uses: log_lines
SELECT
    log_partition,
    log_offset,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty_payload'
        WHEN field.request_method = '' OR field.request_path = '' THEN 'not_a_request'
        WHEN NOT is_entry THEN NULL
        WHEN requested_at IS NULL THEN 'bad_time'
        WHEN field.request_traceid = '' THEN 'no_trace_id'
        WHEN body IS NULL THEN 'bad_body'
        WHEN coalesce(user_header, '') = '' THEN 'no_account'
    END AS reason,
    nullif(field.request_traceid, '') AS trace_id,
    octet_length(value) AS payload_bytes
FROM log_lines
WHERE reason IS NOT NULL
