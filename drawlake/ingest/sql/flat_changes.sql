-- The launch_entries row of every change record.
-- uses: change_records, images
SELECT
    change_records.sequence_number,
    unnest(plain),
    validation_result AS validationSummary_result,
    shipping_doc ->> '$.recipient.firstName' AS shipping_recipient_firstName,
    shipping_doc ->> '$.recipient.lastName' AS shipping_recipient_lastName,
    shipping_doc ->> '$.recipient.phoneNumber' AS shipping_recipient_phoneNumber,
    shipping_doc ->> '$.address.address1' AS shipping_address_address1,
    shipping_doc ->> '$.address.city' AS shipping_address_city,
    shipping_doc ->> '$.address.state' AS shipping_address_state,
    shipping_doc ->> '$.address.postalCode' AS shipping_address_postalCode,
    shipping_doc ->> '$.address.country' AS shipping_address_country,
    shipping_doc ->> '$.address.county' AS shipping_address_county,
    shipping_doc ->> '$.method' AS shipping_method,
    strftime(created_at, '%Y') AS year,
    strftime(created_at, '%m') AS month,
    strftime(created_at, '%d') AS day,
    event_id AS metadata_eventId,
    event_name AS metadata_eventName,
    doc ->> '$.tableName' AS metadata_tableName,
    change_time AS db_item_creationDateTime,
    entry_id AS db_item_key
FROM change_records
LEFT JOIN images ON images.sequence_number = change_records.sequence_number AND side = 'new'
