-- uses: submissions
WITH RECURSIVE shown AS (
    SELECT DISTINCT account_id, unnest(['self:' || account_id, 'device:' || device, 'phone:' || phone]) AS identifier
    FROM submissions
    WHERE account_id IS NOT NULL
),
reach (account_id, other) AS (
    SELECT account_id, account_id FROM shown
    UNION
    SELECT reach.account_id, b.account_id
    FROM reach
    JOIN shown AS a ON a.account_id = reach.other
    JOIN shown AS b USING (identifier)
)
SELECT account_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL
