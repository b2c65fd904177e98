-- The CSV files of both zones.
SELECT
    object_id,
    lake_zone,
    object_key,
    size_bytes,
    make_timestamp(epoch_us(modified_at)) AS modified_at,
    CASE WHEN object_key LIKE 'launch-%' THEN 'launch_entries' ELSE 'waf_entries' END AS table_name,
    regexp_extract(object_key, '.*/') AS folder,
    nullif(regexp_extract(folder, 'year=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS year,
    nullif(regexp_extract(folder, 'month=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS month,
    nullif(regexp_extract(folder, 'day=([^/]*)', 1), '__HIVE_DEFAULT_PARTITION__') AS day,
    (SELECT count(*) FROM lake_records AS r WHERE r.object_id = o.object_id AND record_no > 0) AS row_count,
    (
        SELECT list_transform(string_split(record_text, ','), lambda name: trim(name, ' '))
        FROM lake_records AS r
        WHERE r.object_id = o.object_id AND record_no = 0
    ) AS header
FROM lake_objects AS o
WHERE regexp_full_match(object_key, '(launch-entries|waf-entry/data)/year=[^/]+/month=[^/]+/day=[^/]+/[^/]+\.csv\.gz')
