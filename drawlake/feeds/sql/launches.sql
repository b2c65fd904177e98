-- The calendar, with its times in UTC.
SELECT
    launch_id,
    title,
    make_timestamp(epoch_us(opens_at)) AS opens_at,
    make_timestamp(epoch_us(closes_at)) AS closes_at
FROM launch_calendar
