-- uses: log_ingest_stream
FROM log_ingest_stream WHERE year IS NOT NULL
