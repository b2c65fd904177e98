-- uses: extract_log_fields, log_extract_strict
WITH shorts AS (
    FROM extract_log_fields UNPIVOT (short FOR log_key IN (COLUMNS(* EXCLUDE (log_partition, log_offset))))
),
wholes AS (
    FROM log_extract_strict UNPIVOT (whole FOR log_key IN (COLUMNS(* EXCLUDE (log_partition, log_offset))))
)
SELECT
    log_key,
    count(*) FILTER (short = whole) AS same_count,
    count(*) FILTER (short <> whole AND short = '') AS lost_count,
    count(*) FILTER (short NOT IN (whole, '') AND starts_with(whole, short)) AS cut_count,
    count(*) FILTER (NOT starts_with(whole, short)) AS wrong_count
FROM shorts
JOIN wholes USING (log_partition, log_offset, log_key)
GROUP BY ALL
