-- uses: requests
WITH gaps AS (
    SELECT
        *,
        requested_at > lag(requested_at) OVER (PARTITION BY device ORDER BY requested_at) + INTERVAL 30 MINUTE AS gap
    FROM requests
    WHERE device IS NOT NULL
)
SELECT
    device,
    min(requested_at) AS session_start,
    max(requested_at) AS session_end,
    count(*) AS request_count,
    count(*) FILTER (is_entry) AS entry_request_count
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY device ORDER BY requested_at) AS session_no FROM gaps)
GROUP BY device, session_no
