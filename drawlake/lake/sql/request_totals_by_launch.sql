-- uses: published_rows
SELECT
    launch_id,
    currency,
    sum(copies)::BIGINT AS row_count,
    count(*) AS request_count,
    sum(items)::DECIMAL(28, 2) AS items_total,
    sum(taxes)::DECIMAL(28, 2) AS taxes_total,
    sum(fulfillment)::DECIMAL(28, 2) AS fulfillment_total
FROM (
    SELECT
        cells[list_position(names, 'request_traceid')] AS trace_id,
        cells[list_position(names, 'launchid')] AS launch_id,
        cells[list_position(names, 'currency')] AS currency,
        try_cast(cells[list_position(names, 'totals_items_total')] AS DECIMAL(18, 2)) AS items,
        try_cast(cells[list_position(names, 'totals_taxes_total')] AS DECIMAL(18, 2)) AS taxes,
        try_cast(cells[list_position(names, 'totals_fulfillment_total')] AS DECIMAL(18, 2)) AS fulfillment,
        count(*) AS copies
    FROM published_rows
    WHERE table_name = 'waf_entries' AND trace_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
