-- uses: submissions
SELECT
    kind,
    identifier,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT trace_id) AS request_count,
    count(DISTINCT launch_id) AS launch_count,
    min(requested_at) AS first_time,
    max(requested_at) AS last_time
FROM (
    SELECT *, 'device' AS kind, device AS identifier FROM submissions
    UNION ALL
    SELECT *, 'phone', phone FROM submissions
    UNION ALL
    SELECT *, 'tax_id', unnest(body ->> '$.invoiceInfo[*].taxId') FROM submissions
)
WHERE account_id IS NOT NULL AND identifier <> ''
GROUP BY ALL
HAVING account_count >= 2
