-- uses: published_rows
SELECT
    folder AS old_folder,
    strftime(local_time, '%Y') AS year,
    strftime(local_time, '%m') AS month,
    strftime(local_time, '%d') AS day,
    count(*) AS row_count
FROM (
    SELECT
        folder,
        epoch_ms(try_cast(regexp_extract(cells[5], '^[0-9]{1,14}$') AS BIGINT)) + INTERVAL 8 HOUR AS local_time
    FROM published_rows
    WHERE table_name = 'launch_entries'
)
GROUP BY ALL
