-- uses: submissions
SELECT
    date_trunc('minute', requested_at) AS minute_start,
    launch_id,
    count(*) AS request_count,
    count(*) FILTER (accepted) AS accepted_count,
    count(*) FILTER (refused) AS refused_count,
    count(DISTINCT account_id) AS account_count
FROM submissions
GROUP BY ALL
