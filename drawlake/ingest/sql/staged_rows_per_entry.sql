-- uses: cdc_ingest_stream
SELECT db_item_key, metadata_eventName, count(*) AS row_count FROM cdc_ingest_stream GROUP BY ALL
