-- uses: entries
SELECT
    launch_id,
    coalesce(verdict_then, 'unreviewed') AS verdict_then,
    coalesce(verdict_now, 'unreviewed') AS verdict_now,
    count(*) AS win_count,
    count(*) FILTER (payment_status = 'PAID') AS paid_count,
    count(DISTINCT account_id) AS account_count
FROM (
    SELECT
        entry_id,
        launch_id,
        account_id,
        payment_status,
        last(verdict ORDER BY reviewed_at, review_id) FILTER (epoch_us(reviewed_at) <= epoch_us(created_at))
            AS verdict_then,
        last(verdict ORDER BY reviewed_at, review_id) AS verdict_now
    FROM entries
    LEFT JOIN (SELECT *, if(is_bot, 'bot', 'human') AS verdict FROM account_reviews WHERE is_bot IS NOT NULL)
        USING (account_id)
    WHERE status = 'WINNER' AND created_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
