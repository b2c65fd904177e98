-- The requests that post to the entries endpoint.
-- uses: requests
SELECT
    *,
    body ->> '$.launchId' AS launch_id,
    body ->> '$.checkoutId' AS checkout_id,
    nullif(regexp_replace(body ->> '$.shipping.recipient.phoneNumber', '[^0-9]', '', 'g'), '') AS phone
FROM requests
WHERE is_entry
