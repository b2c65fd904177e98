-- uses: requests, verdicts
WITH RECURSIVE used AS (
    SELECT DISTINCT account_id, resource, coalesce(is_bot, false) AS is_source
    FROM (SELECT account_id, unnest(['device:' || device, 'ip:' || ip]) AS resource FROM requests)
    LEFT JOIN verdicts USING (account_id)
    WHERE account_id IS NOT NULL AND resource IS NOT NULL
),
scores (account_id, is_source, risk, iteration) AS (
    SELECT DISTINCT account_id, is_source, is_source::DOUBLE, 0 FROM used
    UNION ALL
    SELECT account_id, is_source, 0.15 * is_source::DOUBLE + 0.85 * avg(mean), iteration + 1
    FROM used
    JOIN (SELECT resource, iteration, avg(risk) AS mean FROM scores JOIN used USING (account_id) GROUP BY ALL)
        USING (resource)
    WHERE iteration < 10
    GROUP BY account_id, is_source, iteration
)
SELECT account_id, is_source, risk FROM scores WHERE iteration = 10
