-- Every published row as a list of cells, beside its file's details.
-- uses: data_files
SELECT
    data_files.*,
    list_transform(header, lambda name: lower(name)) AS names,
    list_transform(
        regexp_extract_all(record_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda cell: nullif(
            CASE WHEN cell LIKE '"%' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g') ELSE cell END, ''
        )
    ) AS cells
FROM data_files
JOIN lake_records USING (object_id)
WHERE lake_zone = 'published' AND record_no > 0
