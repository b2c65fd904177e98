-- uses: log_lines
SELECT
    body ->> '$.launchId' AS launchId,
    body ->> '$.skuId' AS skuId,
    body ->> '$.locale' AS locale,
    body ->> '$.currency' AS currency,
    body ->> '$.paymentToken' AS paymentToken,
    body ->> '$.channel' AS channel,
    body ->> '$.checkoutId' AS checkoutId,
    body ->> '$.deviceId' AS deviceId,
    body ->> '$.previousEntryId' AS previousEntryId,
    body ->> '$.offerId' AS offerId,
    body ->> '$.postpayLink' AS postpayLink,
    body ->> '$.storeId' AS storeId,
    body ->> '$.retailPickupId' AS retailPickupId,
    umid,
    user_header AS "x-user-id",
    unnest(field)
FROM log_lines
WHERE is_entry
