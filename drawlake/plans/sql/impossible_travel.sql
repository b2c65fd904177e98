-- uses: submissions
WITH located AS (
    SELECT
        *,
        try_cast((body -> '$.geolocation.latitude')::TEXT AS DOUBLE) AS latitude,
        try_cast((body -> '$.geolocation.longitude')::TEXT AS DOUBLE) AS longitude
    FROM submissions
    WHERE account_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    trace_id,
    lag(trace_id) OVER trips AS previous_trace_id,
    account_id,
    requested_at,
    date_diff('second', lag(requested_at) OVER trips, requested_at) AS gap_seconds,
    2 * 6371 * asin(sqrt(least(
        1,
        pow(sin(radians(latitude - lag(latitude) OVER trips) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trips))
            * pow(sin(radians(longitude - lag(longitude) OVER trips) / 2), 2)
    ))) AS distance_km
FROM located
WINDOW trips AS (PARTITION BY account_id ORDER BY requested_at, trace_id)
QUALIFY distance_km > 100 AND distance_km > gap_seconds / 4
