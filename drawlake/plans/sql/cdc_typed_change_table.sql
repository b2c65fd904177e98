-- uses: changes, images
SELECT
    event_id,
    entry_id,
    event_name,
    changed_at,
    image.plain.launchId AS launch_id,
    image.plain.skuId AS sku_id,
    image.plain.upmId AS account_id,
    image.plain.status AS status,
    image.plain.paymentStatus AS payment_status,
    image.plain.postpayRetry AS postpay_retry,
    image.created_at,
    image.reserved_at,
    image.selected_at,
    image.expires_at,
    try_cast(regexp_extract(image.plain.rank, '^-?[0-9]+$') AS BIGINT) AS entry_rank,
    try_cast(regexp_extract(image.plain.sort, '^-?[0-9]+$') AS BIGINT) AS sort_value,
    changed_at::DATE AS change_date
FROM changes
LEFT JOIN images AS image
    ON image.sequence_number = changes.sequence_number AND side = if(event_name = 'REMOVE', 'old', 'new')
