-- uses: change_records, images
SELECT
    change_records.sequence_number,
    CASE
        WHEN coalesce(octet_length(data), 0) = 0 THEN 'empty_payload'
        WHEN doc IS NULL THEN 'malformed'
        WHEN coalesce(event_id, '') = '' THEN 'no_event_id'
        WHEN coalesce(event_name, '') NOT IN ('INSERT', 'MODIFY', 'REMOVE') THEN 'bad_event_name'
        WHEN coalesce(entry_id, '') = '' THEN 'no_key'
        WHEN changed_at IS NULL THEN 'bad_change_time'
        WHEN side IS NULL THEN 'no_image'
        WHEN created_at IS NULL THEN 'bad_creation_time'
        WHEN list_bool_or(list_transform(
            [shipping, totals, validationSummary],
            lambda text: text <> 'null' AND NOT (json_valid(text) AND regexp_matches(text, '^\s*\{'))
        )) THEN 'bad_document'
    END AS reason,
    entry_id,
    octet_length(data) AS payload_bytes
FROM change_records
LEFT JOIN images
    ON images.sequence_number = change_records.sequence_number AND side = if(event_name = 'REMOVE', 'old', 'new')
WHERE reason IS NOT NULL
