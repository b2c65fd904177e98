-- uses: submissions
WITH RECURSIVE nodes (trace_id, requested_at, path, value, problem) AS (
    SELECT trace_id, requested_at, []::TEXT[], body, NULL::TEXT FROM submissions WHERE body IS NOT NULL
    UNION ALL
    SELECT
        trace_id,
        requested_at,
        path,
        value,
        CASE
            WHEN kind IS NULL THEN 'undeclared'
            WHEN regexp_replace(json_type(value), 'U?BIGINT', 'DOUBLE') NOT IN ('NULL', kind) THEN 'wrong_type'
        END
    FROM (
        SELECT
            trace_id,
            requested_at,
            list_append(nodes.path, member.key) AS path,
            member.value,
            array_to_string(list_append(nodes.path, member.key), '/') AS place,
            CASE
                WHEN place = 'invoiceInfo' THEN 'ARRAY'
                WHEN place SIMILAR TO 'geolocation|retailPickupPerson'
                    OR place SIMILAR TO 'shipping(/recipient|/address|/getBy(/minDate|/maxDate)?)?'
                    OR place SIMILAR TO 'totals(/(items|valueAddedServices|fulfillment|taxes)(/details)?)?'
                    OR place SIMILAR TO 'totals/taxes/details/(items|shipping|valueAddedServices)'
                    THEN 'OBJECT'
                WHEN place SIMILAR TO 'geolocation/(latitude|longitude)'
                    OR place SIMILAR TO 'totals/(items|valueAddedServices|fulfillment)/total'
                    OR place SIMILAR TO 'totals/(items|valueAddedServices|fulfillment)/details/(price|discount)'
                    OR place SIMILAR TO 'totals/taxes/(total|details/(items|shipping|valueAddedServices)/tax)'
                    THEN 'DOUBLE'
                WHEN place SIMILAR TO 'launchId|skuId|locale|currency|paymentToken|channel'
                    OR place SIMILAR TO 'checkoutId|deviceId|previousEntryId'
                    OR place SIMILAR TO 'offerId|postpayLink|storeId|retailPickupId|shipping/fulfillmentAnnotation'
                    OR place SIMILAR TO 'invoiceInfo/(type|detail|taxId)|retailPickupPerson/(givenName|familyName)'
                    OR place SIMILAR TO 'shipping/recipient/(first|altFirst|last|altLast|middle)Name'
                    OR place SIMILAR TO 'shipping/recipient/(phoneNumber|email)'
                    OR place SIMILAR TO 'shipping/address/(address[123]|city|state|postalCode|country|county)'
                    OR place SIMILAR TO 'shipping/getBy/(minDate|maxDate)/(dateTime|timezone|precision)'
                    OR place SIMILAR TO 'totals/taxes/details/(items|shipping|valueAddedServices)/type'
                    THEN 'VARCHAR'
            END AS kind
        FROM nodes,
            unnest(list_append(json_extract(nodes.value, '$[*]'), nodes.value)) AS objects (object),
            json_each(object) AS member
        WHERE problem IS NULL AND json_type(object) = 'OBJECT'
    )
)
SELECT
    array_to_string(nodes.path, '.') AS path,
    problem,
    count(DISTINCT trace_id) AS request_count,
    min(requested_at) AS first_time,
    max(requested_at) AS last_time
FROM nodes
WHERE problem IS NOT NULL
GROUP BY ALL
