-- uses: entries
SELECT
    entry_id,
    launch_id,
    status,
    sha256('demo-salt:' || account_id) AS account_hash,
    nullif(
        regexp_extract(regexp_replace(shipping_doc ->> '$.recipient.phoneNumber', '\D', '', 'g'), '\d{3}(\d{4})$', 1),
        ''
    ) AS phone_tail,
    shipping_doc ->> '$.address.state' AS state,
    shipping_doc ->> '$.address.city' AS city,
    coalesce(
        regexp_extract_all(client_ip, '^(\d+\.\d+\.\d+)\.\d+$', 1)[1],
        regexp_extract_all(client_ip, '^([^:]*:[^:]*):', 1)[1]
    ) AS ip_prefix
FROM entries
WHERE live
