-- Every log record as a line, with its fields. Decoding marks invalid bytes with a question mark,
-- so real question marks are set aside for that step.
SELECT
    log_partition,
    log_offset,
    message_key,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    value,
    translate(
        decode(replace(value::TEXT, '?', '\x01')::BLOB, 'replace'),
        '?' || chr(1) || chr(10) || chr(9),
        chr(65533) || '?'
    ) AS line,
    struct_pack(
        host := regexp_extract(line, 'host\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        http_user_agent := regexp_extract(line, 'http_user_agent\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        https := regexp_extract(line, 'https\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        http_cookie := regexp_extract(line, 'http_cookie\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        real_client_ip := regexp_extract(line, 'real_client_ip\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        status := regexp_extract(line, 'status\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        request_method := regexp_extract(line, 'request_method\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        request_path := regexp_extract(line, 'request_path\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        request_traceid := regexp_extract(line, 'request_traceid\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        "time" := regexp_extract(line, 'time\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        user_id := regexp_extract(line, 'user_id\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        request_body := regexp_extract(line, 'request_body\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        wxbb_info_tbl := regexp_extract(line, 'wxbb_info_tbl\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1),
        request_header := regexp_extract(line, 'request_header\(([^)\r\x85\x{2028}\x{2029}]*)\)', 1)
    ) AS field,
    field['request_method'] = 'POST' AND starts_with(field['request_path'], '/launch/entries') AS is_entry,
    try_cast(regexp_extract(field['time'], '^\d{4}-\d\d-\d\d') AS DATE) AS written_date,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(field['time'], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ
    ))) AS requested_at,
    try_cast(regexp_extract(field['request_body'], '^\s*\{.*') AS JSON) AS body,
    try_cast(field['wxbb_info_tbl'] AS JSON) ->> '$.umid' AS umid,
    try_cast(field['request_header'] AS JSON) ->> '$."x-user-id"' AS user_header
FROM firewall_log
