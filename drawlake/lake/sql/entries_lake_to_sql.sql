-- uses: cdc_ingest_stream
SELECT year, month, day, status, count(*) AS row_count, count(DISTINCT db_item_key) AS entry_count
FROM cdc_ingest_stream
WHERE year IS NOT NULL
GROUP BY ALL
