-- uses: submissions
SELECT
    ip,
    window_start,
    window_start + INTERVAL 60 SECOND AS window_end,
    count(*) AS request_count,
    count(*) FILTER (refused) AS refused_count
FROM (
    SELECT *, epoch_ms((floor(epoch(requested_at) / 20)::BIGINT - unnest([0, 1, 2])) * 20000) AS window_start
    FROM submissions
)
WHERE ip IS NOT NULL
GROUP BY ALL
HAVING request_count >= 10
