-- uses: published_rows
SELECT
    cells[1] AS launchId,
    cells[2] AS skuId,
    cells[3] AS locale,
    cells[4] AS currency,
    cells[5] AS paymentToken,
    cells[6] AS channel,
    cells[7] AS checkoutId,
    cells[8] AS deviceId,
    cells[9] AS previousEntryId,
    cells[10] AS offerId,
    cells[11] AS postpayLink,
    cells[12] AS storeId,
    cells[13] AS retailPickupId,
    cells[14] AS umid,
    cells[15] AS "x-user-id",
    cells[16] AS host,
    cells[17] AS http_user_agent,
    cells[18] AS https,
    cells[19] AS http_cookie,
    cells[20] AS real_client_ip,
    cells[21] AS status,
    cells[22] AS request_method,
    cells[23] AS request_path,
    cells[24] AS request_traceid,
    cells[25] AS time,
    cells[26] AS user_id,
    cells[27] AS request_body,
    cells[28] AS wxbb_info_tbl,
    cells[29] AS request_header,
    cells[30] AS shipping_fulfillmentAnnotation,
    cells[31] AS invoiceInfo_type,
    cells[32] AS invoiceInfo_detail,
    cells[33] AS invoiceInfo_taxId,
    cells[34] AS geolocation_latitude,
    cells[35] AS geolocation_longitude,
    cells[36] AS retailPickupPerson_givenName,
    cells[37] AS retailPickupPerson_familyName,
    cells[38] AS shipping_recipient_firstName,
    cells[39] AS shipping_recipient_altFirstName,
    cells[40] AS shipping_recipient_lastName,
    cells[41] AS shipping_recipient_altLastName,
    cells[42] AS shipping_recipient_middleName,
    cells[43] AS shipping_recipient_phoneNumber,
    cells[44] AS shipping_recipient_email,
    cells[45] AS shipping_address_address1,
    cells[46] AS shipping_address_address2,
    cells[47] AS shipping_address_address3,
    cells[48] AS shipping_address_city,
    cells[49] AS shipping_address_state,
    cells[50] AS shipping_address_postalCode,
    cells[51] AS shipping_address_country,
    cells[52] AS shipping_address_county,
    cells[53] AS totals_items_total,
    cells[54] AS totals_valueAddedServices_total,
    cells[55] AS totals_taxes_total,
    cells[56] AS totals_fulfillment_total,
    cells[57] AS shipping_getBy_minDate_dateTime,
    cells[58] AS shipping_getBy_minDate_timezone,
    cells[59] AS shipping_getBy_minDate_precision,
    cells[60] AS shipping_getBy_maxDate_dateTime,
    cells[61] AS shipping_getBy_maxDate_timezone,
    cells[62] AS shipping_getBy_maxDate_precision,
    cells[63] AS totals_items_details_price,
    cells[64] AS totals_items_details_discount,
    cells[65] AS totals_valueAddedServices_details_price,
    cells[66] AS totals_valueAddedServices_details_discount,
    cells[67] AS totals_fulfillment_details_price,
    cells[68] AS totals_fulfillment_details_discount,
    cells[69] AS totals_taxes_details_items_tax,
    cells[70] AS totals_taxes_details_items_type,
    cells[71] AS totals_taxes_details_shipping_tax,
    cells[72] AS totals_taxes_details_shipping_type,
    cells[73] AS totals_taxes_details_valueAddedServices_tax,
    cells[74] AS totals_taxes_details_valueAddedServices_type,
    year,
    month,
    day
FROM published_rows
WHERE table_name = 'waf_entries'
