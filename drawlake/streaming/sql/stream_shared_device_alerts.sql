-- uses: submissions
SELECT
    device,
    account_id AS third_account,
    min(requested_at) AS crossed_at,
    count(*) OVER (PARTITION BY device) AS account_count
FROM submissions
WHERE device IS NOT NULL AND account_id IS NOT NULL
GROUP BY device, account_id
QUALIFY row_number() OVER (PARTITION BY device ORDER BY crossed_at, account_id) = 3
