-- uses: submissions, entries
SELECT launch_id, title, submitted.*, entered.*
FROM launch_calendar AS launch,
    LATERAL (
        SELECT
            count(*) AS request_count,
            count(DISTINCT checkout_id) AS checkout_count,
            count(DISTINCT checkout_id) FILTER (accepted) AS accepted_checkouts
        FROM submissions
        WHERE submissions.launch_id = launch.launch_id
    ) AS submitted,
    LATERAL (
        SELECT
            count(*) AS entry_count,
            count(*) FILTER (validation_result = 'VALID') AS valid_count,
            count(*) FILTER (status = 'WINNER') AS winner_count,
            count(*) FILTER (status = 'WINNER' AND payment_status = 'PAID') AS paid_count
        FROM entries
        WHERE entries.launch_id = launch.launch_id
    ) AS entered
