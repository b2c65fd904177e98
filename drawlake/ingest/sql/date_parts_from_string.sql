-- uses: log_lines
SELECT
    log_partition,
    log_offset,
    field.time,
    strftime(written_date, '%Y') AS year,
    strftime(written_date, '%m') AS month,
    strftime(written_date, '%d') AS day
FROM log_lines
WHERE is_entry
