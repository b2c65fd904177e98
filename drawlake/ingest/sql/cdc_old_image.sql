-- uses: change_records, images
SELECT
    sequence_number,
    event_id AS metadata_eventId,
    event_name AS metadata_eventName,
    change_time AS db_item_creationDateTime,
    entry_id AS db_item_key,
    unnest(plain),
    strftime(created_at, '%Y') AS year,
    strftime(created_at, '%m') AS month,
    strftime(created_at, '%d') AS day
FROM change_records
JOIN images USING (sequence_number)
WHERE side = 'old'
