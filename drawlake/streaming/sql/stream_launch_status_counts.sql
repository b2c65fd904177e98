-- uses: entries
SELECT launch_id, status, count(*) AS entry_count, count(*) FILTER (payment_status = 'PAID') AS paid_count
FROM entries
WHERE live
GROUP BY ALL
