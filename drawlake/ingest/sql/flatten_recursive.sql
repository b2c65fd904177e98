-- uses: log_lines
WITH invoiced AS (
    SELECT *, unnest(CASE WHEN len(invoices) > 0 THEN invoices ELSE [NULL] END) AS invoice
    FROM (SELECT *, json_extract(body, '$.invoiceInfo[*]') AS invoices FROM log_lines WHERE is_entry)
)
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
    unnest(field),
    body ->> '$.shipping.fulfillmentAnnotation' AS shipping_fulfillmentAnnotation,
    invoice ->> '$.type' AS invoiceInfo_type,
    invoice ->> '$.detail' AS invoiceInfo_detail,
    invoice ->> '$.taxId' AS invoiceInfo_taxId,
    try_cast((body -> '$.geolocation.latitude')::TEXT AS DOUBLE) AS geolocation_latitude,
    try_cast((body -> '$.geolocation.longitude')::TEXT AS DOUBLE) AS geolocation_longitude,
    body ->> '$.retailPickupPerson.givenName' AS retailPickupPerson_givenName,
    body ->> '$.retailPickupPerson.familyName' AS retailPickupPerson_familyName,
    body ->> '$.shipping.recipient.firstName' AS shipping_recipient_firstName,
    body ->> '$.shipping.recipient.altFirstName' AS shipping_recipient_altFirstName,
    body ->> '$.shipping.recipient.lastName' AS shipping_recipient_lastName,
    body ->> '$.shipping.recipient.altLastName' AS shipping_recipient_altLastName,
    body ->> '$.shipping.recipient.middleName' AS shipping_recipient_middleName,
    body ->> '$.shipping.recipient.phoneNumber' AS shipping_recipient_phoneNumber,
    body ->> '$.shipping.recipient.email' AS shipping_recipient_email,
    body ->> '$.shipping.address.address1' AS shipping_address_address1,
    body ->> '$.shipping.address.address2' AS shipping_address_address2,
    body ->> '$.shipping.address.address3' AS shipping_address_address3,
    body ->> '$.shipping.address.city' AS shipping_address_city,
    body ->> '$.shipping.address.state' AS shipping_address_state,
    body ->> '$.shipping.address.postalCode' AS shipping_address_postalCode,
    body ->> '$.shipping.address.country' AS shipping_address_country,
    body ->> '$.shipping.address.county' AS shipping_address_county,
    try_cast((body -> '$.totals.items.total')::TEXT AS DOUBLE) AS totals_items_total,
    try_cast((body -> '$.totals.valueAddedServices.total')::TEXT AS DOUBLE) AS totals_valueAddedServices_total,
    try_cast((body -> '$.totals.taxes.total')::TEXT AS DOUBLE) AS totals_taxes_total,
    try_cast((body -> '$.totals.fulfillment.total')::TEXT AS DOUBLE) AS totals_fulfillment_total,
    body ->> '$.shipping.getBy.minDate.dateTime' AS shipping_getBy_minDate_dateTime,
    body ->> '$.shipping.getBy.minDate.timezone' AS shipping_getBy_minDate_timezone,
    body ->> '$.shipping.getBy.minDate.precision' AS shipping_getBy_minDate_precision,
    body ->> '$.shipping.getBy.maxDate.dateTime' AS shipping_getBy_maxDate_dateTime,
    body ->> '$.shipping.getBy.maxDate.timezone' AS shipping_getBy_maxDate_timezone,
    body ->> '$.shipping.getBy.maxDate.precision' AS shipping_getBy_maxDate_precision,
    try_cast((body -> '$.totals.items.details.price')::TEXT AS DOUBLE) AS totals_items_details_price,
    try_cast((body -> '$.totals.items.details.discount')::TEXT AS DOUBLE) AS totals_items_details_discount,
    try_cast((body -> '$.totals.valueAddedServices.details.price')::TEXT AS DOUBLE)
        AS totals_valueAddedServices_details_price,
    try_cast((body -> '$.totals.valueAddedServices.details.discount')::TEXT AS DOUBLE)
        AS totals_valueAddedServices_details_discount,
    try_cast((body -> '$.totals.fulfillment.details.price')::TEXT AS DOUBLE) AS totals_fulfillment_details_price,
    try_cast((body -> '$.totals.fulfillment.details.discount')::TEXT AS DOUBLE)
        AS totals_fulfillment_details_discount,
    try_cast((body -> '$.totals.taxes.details.items.tax')::TEXT AS DOUBLE) AS totals_taxes_details_items_tax,
    body ->> '$.totals.taxes.details.items.type' AS totals_taxes_details_items_type,
    try_cast((body -> '$.totals.taxes.details.shipping.tax')::TEXT AS DOUBLE) AS totals_taxes_details_shipping_tax,
    body ->> '$.totals.taxes.details.shipping.type' AS totals_taxes_details_shipping_type,
    try_cast((body -> '$.totals.taxes.details.valueAddedServices.tax')::TEXT AS DOUBLE)
        AS totals_taxes_details_valueAddedServices_tax,
    body ->> '$.totals.taxes.details.valueAddedServices.type' AS totals_taxes_details_valueAddedServices_type
FROM invoiced
