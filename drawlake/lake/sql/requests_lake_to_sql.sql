-- uses: log_ingest_stream
SELECT year, month, day, status, count(*) AS row_count, count(DISTINCT request_traceid) AS trace_count
FROM log_ingest_stream
WHERE year IS NOT NULL
GROUP BY ALL
