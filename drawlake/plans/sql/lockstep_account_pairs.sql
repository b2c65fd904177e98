-- uses: entries
SELECT
    a.account_id AS account_a,
    b.account_id AS account_b,
    count(DISTINCT launch_id) AS launch_count,
    min(abs(epoch_ms(a.created_at) - epoch_ms(b.created_at))) AS min_gap_ms
FROM entries AS a
JOIN entries AS b USING (launch_id, client_ip)
WHERE a.account_id < b.account_id AND abs(epoch_ms(a.created_at) - epoch_ms(b.created_at)) <= 5000
GROUP BY ALL
HAVING launch_count >= 2
