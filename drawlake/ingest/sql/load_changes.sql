-- uses: cdc_ingest_stream
FROM cdc_ingest_stream
