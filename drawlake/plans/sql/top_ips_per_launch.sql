-- uses: submissions
SELECT
    launch_id,
    (row_number() OVER (PARTITION BY launch_id ORDER BY count(*) DESC, ip))::INTEGER AS position,
    ip,
    count(*) AS request_count,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (refused) AS refused_count
FROM submissions
WHERE launch_id IS NOT NULL AND ip IS NOT NULL
GROUP BY launch_id, ip
QUALIFY position <= 10
