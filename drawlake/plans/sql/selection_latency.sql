-- uses: entries
SELECT
    launch_id,
    status,
    len(waits) AS entry_count,
    waits[(50 * entry_count + 99) // 100] AS p50_ms,
    waits[(90 * entry_count + 99) // 100] AS p90_ms,
    waits[(99 * entry_count + 99) // 100] AS p99_ms,
    waits[-1] AS max_ms
FROM (
    SELECT launch_id, status, list_sort(list(epoch_ms(selected_at) - epoch_ms(created_at))) AS waits
    FROM entries
    WHERE selected_at IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
