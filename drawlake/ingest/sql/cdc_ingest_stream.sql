-- uses: project_ordered
SELECT * REPLACE (postpayRetry::BOOLEAN AS postpayRetry, reentryPermitted::BOOLEAN AS reentryPermitted)
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*)::TEXT, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS "\0"
    FROM project_ordered
)
