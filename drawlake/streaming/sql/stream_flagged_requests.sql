-- uses: submissions, verdicts
SELECT
    trace_id, account_id, ip, requested_at, launch_id,
    title AS launch_title,
    review_id,
    reviewed_at <= requested_at AS known_before
FROM submissions
JOIN verdicts USING (account_id)
LEFT JOIN launch_calendar USING (launch_id)
WHERE is_bot
