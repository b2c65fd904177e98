-- uses: cdc_ingest_stream
SELECT metadata_eventName AS event_name, count(*) AS staged_rows, count(year) AS published_rows
FROM cdc_ingest_stream
GROUP BY ALL
