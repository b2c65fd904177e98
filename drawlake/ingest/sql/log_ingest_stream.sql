-- uses: flatten_recursive
SELECT
    nullif(regexp_replace(COLUMNS(* EXCLUDE (written_date))::TEXT, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS "\0",
    strftime(written_date, '%Y') AS year,
    strftime(written_date, '%m') AS month,
    strftime(written_date, '%d') AS day
FROM (SELECT *, try_cast(regexp_extract(time, '^\d{4}-\d\d-\d\d') AS DATE) AS written_date FROM flatten_recursive)
