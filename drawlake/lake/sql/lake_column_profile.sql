-- uses: published_rows
SELECT
    table_name,
    column_no,
    column_name,
    count(cells) AS row_count,
    count(cells) - count(cells[column_no]) AS null_count,
    count(*) FILTER (cells[column_no] = 'null') AS null_text_count,
    count(DISTINCT cells[column_no]) AS distinct_count,
    min(length(cells[column_no]))::INTEGER AS min_length,
    max(length(cells[column_no]))::INTEGER AS max_length
FROM catalog_columns
LEFT JOIN published_rows USING (table_name)
WHERE NOT is_partition_key
GROUP BY ALL
