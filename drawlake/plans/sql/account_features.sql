-- uses: requests, entries, launches
SELECT
    account_id,
    count(trace_id) AS request_count,
    count(*) FILTER (is_entry) AS entry_request_count,
    count(*) FILTER (refused) AS refused_count,
    count(DISTINCT ip) AS ip_count,
    count(DISTINCT device) AS device_count,
    min(requested_at) AS first_request_at,
    max(requested_at) AS last_request_at,
    count(entry_id) AS entry_count,
    count(DISTINCT launch_id) AS launch_count,
    count(*) FILTER (status = 'WINNER') AS win_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    min((epoch_us(created_at) - epoch_us(opens_at)) // 1000) FILTER (created_at >= opens_at) AS fastest_entry_ms
FROM (FROM requests UNION ALL BY NAME FROM entries LEFT JOIN launches USING (launch_id))
WHERE account_id IS NOT NULL
GROUP BY ALL
