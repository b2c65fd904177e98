-- uses: change_records, images
SELECT
    sequence_number,
    entry_id,
    plain.currency AS currency,
    try_cast(try_cast(totals AS JSON) ->> '$.items.total' AS DECIMAL(18, 2)) AS items_total,
    try_cast(try_cast(totals AS JSON) ->> '$.items.details.price' AS DECIMAL(18, 2)) AS items_price,
    try_cast(try_cast(totals AS JSON) ->> '$.items.details.discount' AS DECIMAL(18, 2)) AS items_discount,
    items_total = items_price::DECIMAL(20, 2) - items_discount AS adds_up
FROM change_records
JOIN images USING (sequence_number)
WHERE side = 'new' AND totals IS NOT NULL
