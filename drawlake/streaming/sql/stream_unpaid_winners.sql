-- uses: changes
SELECT
    entry_id,
    min(changed_at) FILTER (status = 'WINNER') AS won_at,
    won_at + INTERVAL 30 MINUTE AS due_at,
    min(changed_at) FILTER (payment_status = 'PAID') AS paid_at
FROM changes
GROUP BY entry_id
HAVING (paid_at IS NULL OR paid_at > due_at) AND due_at < (SELECT max(changed_at) FROM changes)
