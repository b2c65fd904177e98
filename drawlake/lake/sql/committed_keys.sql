-- The staging keys that a commit log has added.
SELECT DISTINCT substr(commit ->> '$.path', len('lake://staging/') + 1) AS object_key
FROM lake_objects
JOIN (SELECT object_id, try_cast(record_text AS JSON) AS commit FROM lake_records) USING (object_id)
WHERE lake_zone = 'staging'
    AND regexp_matches(lake_objects.object_key, '^(launch-entries|waf-entry/data)/_spark_metadata/')
    AND (commit ->> '$.action') = 'add'
    AND starts_with(commit ->> '$.path', 'lake://staging/')
