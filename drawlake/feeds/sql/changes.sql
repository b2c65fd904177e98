-- The first delivery of each valid change with its new image, numbered per key from both ends.
-- uses: change_records, images
SELECT
    valid.* EXCLUDE (data, doc),
    images.* EXCLUDE (sequence_number, side),
    plain.launchId AS launch_id,
    plain.skuId AS sku_id,
    plain.upmId AS account_id,
    plain.checkoutId AS checkout_id,
    plain.status AS status,
    plain.paymentStatus AS payment_status,
    plain.trueClientIp AS client_ip,
    row_number() OVER (PARTITION BY entry_id ORDER BY changed_at, event_name, event_id) AS step,
    count(*) OVER (PARTITION BY entry_id) AS steps
FROM (
    SELECT *
    FROM change_records
    WHERE event_id <> '' AND entry_id <> '' AND changed_at IS NOT NULL
        AND (event_name = 'REMOVE' OR event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sequence_number) = 1
) AS valid
LEFT JOIN images ON images.sequence_number = valid.sequence_number AND side = 'new'
