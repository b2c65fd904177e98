-- uses: entries
SELECT
    level::INTEGER AS level,
    CASE WHEN level >= 1 THEN launch_id END AS launch_id,
    CASE WHEN level >= 2 THEN sku_id END AS sku_id,
    CASE WHEN level >= 3 THEN plain.channel END AS channel,
    count(*) AS entry_count,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (status = 'WINNER') AS winner_count,
    winner_count / entry_count AS win_rate
FROM entries, range(4) AS levels (level)
GROUP BY 1, 2, 3, 4
