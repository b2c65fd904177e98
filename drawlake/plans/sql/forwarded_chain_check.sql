-- uses: entries
SELECT
    entry_id,
    client_ip,
    coalesce(len(hops), 0)::INTEGER AS hop_count,
    hops[1] AS first_hop,
    hops[-1] AS last_hop,
    list_position(hops, client_ip)::INTEGER AS client_position,
    CASE
        WHEN hop_count = 0 OR client_ip IS NULL THEN 'unknown'
        WHEN client_position IS NULL THEN 'client_absent'
        WHEN client_position = 1 THEN 'consistent'
        ELSE 'hops_before_client'
    END AS finding
FROM (
    SELECT *, [trim(hop, ' ') FOR hop IN string_split(plain.forwardedFor, ',') IF trim(hop, ' ') <> ''] AS hops
    FROM entries
)
