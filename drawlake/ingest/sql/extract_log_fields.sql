-- uses: log_lines
SELECT log_partition, log_offset, unnest(field) FROM log_lines
