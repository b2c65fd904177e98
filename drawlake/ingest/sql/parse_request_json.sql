-- uses: log_lines
SELECT
    field.request_traceid,
    body ->> '$.launchId' AS launchId,
    try_cast((body -> '$.totals.items.total')::TEXT AS DOUBLE) AS items_total,
    CASE WHEN json_type(body, '$.invoiceInfo') = 'ARRAY' THEN json_array_length(body, '$.invoiceInfo')::INTEGER END
        AS invoice_count,
    umid AS device,
    user_header AS account_id
FROM log_lines
WHERE is_entry
