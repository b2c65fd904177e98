-- The declared attributes of every image, with the values that are derived from them.
-- uses: change_records
SELECT
    sequence_number,
    side,
    struct_pack(
        id := image ->> '$.id.S',
        appId := image ->> '$.appId.S',
        channel := image ->> '$.channel.S',
        checkoutId := image ->> '$.checkoutId.S',
        creationTimestamp := image ->> '$.creationTimestamp.N',
        currency := image ->> '$.currency.S',
        forwardedFor := image ->> '$.forwardedFor.S',
        geolocation := image ->> '$.geolocation.S',
        launchId := image ->> '$.launchId.S',
        launchSkuStatus := image ->> '$.launchSkuStatus.S',
        launchSkuStatusValidation := image ->> '$.launchSkuStatusValidation.S',
        locale := image ->> '$.locale.S',
        paymentStatus := image ->> '$.paymentStatus.S',
        paymentToken := image ->> '$.paymentToken.S',
        postpayLink := image ->> '$.postpayLink.S',
        postpayRetry := CASE (image -> '$.postpayRetry.BOOL')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END,
        rank := image ->> '$.rank.N',
        reentryPermitted := CASE (image -> '$.reentryPermitted.BOOL')::TEXT
            WHEN 'true' THEN true WHEN 'false' THEN false END,
        reservationId := image ->> '$.reservationId.S',
        reservationJobId := image ->> '$.reservationJobId.S',
        reservationTimestamp := image ->> '$.reservationTimestamp.N',
        retailPickupPerson := image ->> '$.retailPickupPerson.S',
        selectedTimestamp := image ->> '$.selectedTimestamp.N',
        skuId := image ->> '$.skuId.S',
        sort := image ->> '$.sort.N',
        status := image ->> '$.status.S',
        upmId := image ->> '$.upmId.S',
        ttl := image ->> '$.ttl.N',
        traceContext := image ->> '$.traceContext.S',
        trueClientIp := image ->> '$.trueClientIp.S',
        userAgent := image ->> '$.userAgent.S',
        userType := image ->> '$.userType.S',
        waitingReason := image ->> '$.waitingReason.S'
    ) AS plain,
    image ->> '$.shipping.S' AS shipping,
    image ->> '$.totals.S' AS totals,
    image ->> '$.validationSummary.S' AS validationSummary,
    try_cast(shipping AS JSON) AS shipping_doc,
    try_cast(validationSummary AS JSON) ->> '$.result' AS validation_result,
    epoch_ms(try_cast(regexp_extract(plain['creationTimestamp'], '^[0-9]{1,14}$') AS BIGINT)) AS created_at,
    epoch_ms(try_cast(regexp_extract(plain['reservationTimestamp'], '^[0-9]{1,14}$') AS BIGINT)) AS reserved_at,
    epoch_ms(try_cast(regexp_extract(plain['selectedTimestamp'], '^[0-9]{1,14}$') AS BIGINT)) AS selected_at,
    epoch_ms(try_cast(regexp_extract(plain['ttl'], '^[0-9]{1,11}$') AS BIGINT) * 1000) AS expires_at
FROM (
    SELECT sequence_number, 'new' AS side, new_image AS image FROM change_records
    UNION ALL
    SELECT sequence_number, 'old', old_image FROM change_records
)
WHERE image IS NOT NULL
