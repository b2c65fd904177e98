-- uses: requests
SELECT
    ip,
    count(*) AS request_count,
    count(DISTINCT account_id) AS account_count,
    max(load) AS peak_requests,
    first(requested_at ORDER BY load DESC, requested_at) AS peak_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_ms(requested_at) RANGE 59999 PRECEDING) AS load
    FROM requests
    WHERE ip IS NOT NULL
)
GROUP BY ip
