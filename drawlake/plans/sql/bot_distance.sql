-- uses: requests, verdicts
WITH RECURSIVE used AS (
    SELECT DISTINCT account_id, device FROM requests WHERE account_id IS NOT NULL AND device IS NOT NULL
),
reached (account_id, hops, nearest_bot) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM verdicts SEMI JOIN used USING (account_id) WHERE is_bot
    UNION ALL
    SELECT b.account_id, min(hops) + 1, min(nearest_bot)
    FROM reached
    JOIN used AS a USING (account_id)
    JOIN used AS b USING (device)
    WHERE b.account_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY ALL
)
FROM reached
