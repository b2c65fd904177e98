-- uses: log_lines
SELECT log_offset, log_partition, message_key, arrived_at, unnest(field) FROM log_lines WHERE is_entry
