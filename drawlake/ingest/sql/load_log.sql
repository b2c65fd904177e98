-- uses: log_ingest_stream
SELECT year, month, day, count(*) AS row_count FROM log_ingest_stream GROUP BY ALL
