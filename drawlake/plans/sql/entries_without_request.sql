-- uses: requests, submissions, entries
SELECT
    entry_id,
    launch_id,
    account_id,
    status,
    created_at,
    (
        SELECT count(*)
        FROM requests
        WHERE requests.account_id = entries.account_id AND abs(epoch_ms(requested_at) - epoch_ms(created_at)) <= 600000
    ) AS nearby_requests
FROM entries
ANTI JOIN submissions USING (checkout_id)
WHERE created_at BETWEEN (SELECT min(requested_at) FROM requests) AND (SELECT max(requested_at) FROM requests)
