-- uses: published_rows
WITH bodies AS (
    SELECT trace_id, try_cast(text AS JSON) AS body, json_extract(body, '$.invoiceInfo[*]') AS invoices
    FROM (SELECT DISTINCT cells[24] AS trace_id, cells[27] AS text FROM published_rows WHERE table_name = 'waf_entries')
    WHERE trace_id IS NOT NULL
)
SELECT
    trace_id,
    body ->> '$.launchId' AS launch_id,
    body ->> '$.checkoutId' AS checkout_id,
    generate_subscripts(invoices, 1)::INTEGER AS invoice_no,
    unnest(invoices) ->> '$.type' AS invoice_type,
    unnest(invoices) ->> '$.detail' AS invoice_detail,
    unnest(invoices) ->> '$.taxId' AS tax_id
FROM bodies
