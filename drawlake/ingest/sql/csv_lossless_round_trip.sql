-- uses: images
SELECT
    entry_changes.sequence_number,
    plain.userAgent AS user_agent,
    plain.geolocation AS geolocation,
    plain.waitingReason AS waiting_reason,
    plain.postpayRetry AS postpay_retry,
    shipping AS shipping_json,
    shipping_doc ->> '$.recipient.firstName' AS first_name,
    shipping_doc ->> '$.recipient.phoneNumber' AS phone_number,
    shipping_doc ->> '$.address.address1' AS address1
FROM entry_changes
LEFT JOIN images ON images.sequence_number = entry_changes.sequence_number AND side = 'new'
