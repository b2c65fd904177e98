-- uses: log_lines
SELECT log_partition, log_offset, field.request_traceid, field.request_method, field.request_path
FROM log_lines
WHERE is_entry
