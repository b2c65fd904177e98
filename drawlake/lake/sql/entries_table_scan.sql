-- uses: published_rows
SELECT
    cells[1] AS id,
    cells[2] AS appid,
    cells[3] AS channel,
    cells[4] AS checkoutid,
    cells[5] AS creationtimestamp,
    cells[6] AS currency,
    cells[7] AS forwardedfor,
    cells[8] AS geolocation,
    cells[9] AS launchid,
    cells[10] AS launchskustatus,
    cells[11] AS launchskustatusvalidation,
    cells[12] AS locale,
    cells[13] AS paymentstatus,
    cells[14] AS paymenttoken,
    cells[15] AS postpaylink,
    CASE lower(cells[16]) WHEN 'true' THEN true WHEN 'false' THEN false END AS postpayretry,
    cells[17] AS rank,
    CASE lower(cells[18]) WHEN 'true' THEN true WHEN 'false' THEN false END AS retrypermitted,
    cells[19] AS reservationid,
    cells[20] AS reservationjobid,
    cells[21] AS reservationtimestamp,
    cells[22] AS retailpickuperson,
    cells[23] AS selectedtimestamp,
    cells[24] AS skuid,
    cells[25] AS sort,
    cells[26] AS status,
    cells[27] AS upmid,
    cells[28] AS ttl,
    cells[29] AS tracecontext,
    cells[30] AS trueclientip,
    cells[31] AS useragent,
    cells[32] AS usertype,
    cells[33] AS waitingreason,
    cells[34] AS validationsummary_result,
    cells[35] AS shipping_recipient_firstname,
    cells[36] AS shipping_recipient_lastname,
    cells[37] AS shipping_recipient_phonenumber,
    cells[38] AS shipping_address_address1,
    cells[39] AS shipping_address_city,
    cells[40] AS shipping_address_state,
    cells[41] AS shipping_address_postalcode,
    cells[42] AS shipping_address_country,
    cells[43] AS shipping_address_county,
    cells[44] AS shipping_method,
    cells[45] AS metadata_eventid,
    cells[46] AS metadata_eventname,
    cells[47] AS metadata_tablename,
    cells[48] AS db_item_creationdatetime,
    cells[49] AS db_item_key,
    year,
    month,
    day
FROM published_rows
WHERE table_name = 'launch_entries'
