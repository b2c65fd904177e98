-- uses: log_lines
SELECT
    log_partition,
    log_offset,
    regexp_extract(line, '(?s)(?:^|,\s*)host\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS host,
    regexp_extract(line, '(?s)(?:^|,\s*)http_user_agent\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS http_user_agent,
    regexp_extract(line, '(?s)(?:^|,\s*)https\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS https,
    regexp_extract(line, '(?s)(?:^|,\s*)http_cookie\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS http_cookie,
    regexp_extract(line, '(?s)(?:^|,\s*)real_client_ip\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS real_client_ip,
    regexp_extract(line, '(?s)(?:^|,\s*)status\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS status,
    regexp_extract(line, '(?s)(?:^|,\s*)request_method\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS request_method,
    regexp_extract(line, '(?s)(?:^|,\s*)request_path\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS request_path,
    regexp_extract(line, '(?s)(?:^|,\s*)request_traceid\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS request_traceid,
    regexp_extract(line, '(?s)(?:^|,\s*)time\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS time,
    regexp_extract(line, '(?s)(?:^|,\s*)user_id\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS user_id,
    regexp_extract(line, '(?s)(?:^|,\s*)request_body\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS request_body,
    regexp_extract(line, '(?s)(?:^|,\s*)wxbb_info_tbl\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS wxbb_info_tbl,
    regexp_extract(line, '(?s)(?:^|,\s*)request_header\((.*?)\)(?:\s*$|,\s*\w+\()', 1) AS request_header
FROM log_lines
