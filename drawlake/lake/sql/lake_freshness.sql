-- uses: data_files
SELECT
    s.folder,
    count(*) AS staged_files,
    count(*) FILTER (p.modified_at IS NULL OR p.modified_at < s.modified_at) AS waiting_files,
    avg(date_sub('ms', s.modified_at, p.modified_at)) FILTER (p.modified_at >= s.modified_at) AS mean_publish_wait_ms,
    max(date_sub('ms', s.modified_at, p.modified_at)) FILTER (p.modified_at >= s.modified_at) AS max_publish_wait_ms,
    min(s.modified_at) AS first_staged_at,
    min(p.modified_at) AS first_published_at,
    min(registration) AS registered_at,
    CASE WHEN first_published_at IS NOT NULL AND min(registration) IS NOT NULL
        THEN greatest(0, date_sub('ms', first_staged_at, greatest(first_published_at, min(registration))))
    END AS visible_after_ms
FROM data_files AS s
LEFT JOIN data_files AS p ON p.object_key = s.object_key AND p.lake_zone = 'published'
LEFT JOIN (SELECT folder, make_timestamp(epoch_us(registered_at)) AS registration FROM catalog_partitions) AS known
    ON known.folder = s.folder
WHERE s.lake_zone = 'staging' AND s.year IS NOT NULL
GROUP BY s.folder
