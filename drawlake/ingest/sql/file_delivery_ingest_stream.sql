WITH parsed AS (
    SELECT
        line_id,
        try_cast(item_json AS JSON) AS item,
        try_cast(item ->> '$.shipping' AS JSON) AS shipping,
        epoch_ms(try_cast(regexp_extract(item ->> '$.creationTimestamp', '^[0-9]{1,14}$') AS BIGINT)) AS created_at
    FROM entry_export
),
flat AS (
    SELECT
        line_id,
        item ->> '$.id' AS id,
        item ->> '$.appId' AS appId,
        item ->> '$.channel' AS channel,
        item ->> '$.checkoutId' AS checkoutId,
        item ->> '$.creationTimestamp' AS creationTimestamp,
        item ->> '$.currency' AS currency,
        item ->> '$.forwardedFor' AS forwardedFor,
        item ->> '$.geolocation' AS geolocation,
        item ->> '$.launchId' AS launchId,
        item ->> '$.launchSkuStatus' AS launchSkuStatus,
        item ->> '$.launchSkuStatusValidation' AS launchSkuStatusValidation,
        item ->> '$.locale' AS locale,
        item ->> '$.paymentStatus' AS paymentStatus,
        item ->> '$.paymentToken' AS paymentToken,
        item ->> '$.postpayLink' AS postpayLink,
        CASE WHEN json_type(item, '$.postpayRetry') = 'BOOLEAN' THEN item ->> '$.postpayRetry' END
            AS postpayRetry,
        item ->> '$.rank' AS rank,
        CASE WHEN json_type(item, '$.reentryPermitted') = 'BOOLEAN' THEN item ->> '$.reentryPermitted' END
            AS reentryPermitted,
        item ->> '$.reservationId' AS reservationId,
        item ->> '$.reservationJobId' AS reservationJobId,
        item ->> '$.reservationTimestamp' AS reservationTimestamp,
        item ->> '$.retailPickupPerson' AS retailPickupPerson,
        item ->> '$.selectedTimestamp' AS selectedTimestamp,
        item ->> '$.skuId' AS skuId,
        item ->> '$.sort' AS sort,
        item ->> '$.status' AS status,
        item ->> '$.upmId' AS upmId,
        item ->> '$.ttl' AS ttl,
        item ->> '$.traceContext' AS traceContext,
        item ->> '$.trueClientIp' AS trueClientIp,
        item ->> '$.userAgent' AS userAgent,
        item ->> '$.userType' AS userType,
        item ->> '$.waitingReason' AS waitingReason,
        try_cast(item ->> '$.validationSummary' AS JSON) ->> '$.result' AS validationSummary_result,
        shipping ->> '$.recipient.firstName' AS shipping_recipient_firstName,
        shipping ->> '$.recipient.lastName' AS shipping_recipient_lastName,
        shipping ->> '$.recipient.phoneNumber' AS shipping_recipient_phoneNumber,
        shipping ->> '$.address.address1' AS shipping_address_address1,
        shipping ->> '$.address.city' AS shipping_address_city,
        shipping ->> '$.address.state' AS shipping_address_state,
        shipping ->> '$.address.postalCode' AS shipping_address_postalCode,
        shipping ->> '$.address.country' AS shipping_address_country,
        shipping ->> '$.address.county' AS shipping_address_county,
        shipping ->> '$.method' AS shipping_method,
        strftime(created_at, '%Y') AS year,
        strftime(created_at, '%m') AS month,
        strftime(created_at, '%d') AS day
    FROM parsed
)
SELECT * REPLACE (
    line_id::BIGINT AS line_id,
    postpayRetry::BOOLEAN AS postpayRetry,
    reentryPermitted::BOOLEAN AS reentryPermitted
)
FROM (SELECT nullif(regexp_replace(COLUMNS(*)::TEXT, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS "\0" FROM flat)
