-- uses: submissions, entries
SELECT
    trace_id,
    requested_at,
    checkout_id,
    entry_id,
    status AS entry_status,
    epoch_ms(created_at) - epoch_ms(requested_at) AS delay_ms,
    submissions.account_id = entries.account_id AS same_account,
    ip = client_ip AS same_ip,
    (body ->> '$.skuId') = sku_id AS same_sku
FROM submissions
LEFT JOIN entries USING (checkout_id)
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY entry_id) = 1
