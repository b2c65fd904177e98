-- uses: log_lines
SELECT log_partition, log_offset, line FROM log_lines
