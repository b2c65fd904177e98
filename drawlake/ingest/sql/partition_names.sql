-- uses: flat_changes
SELECT 'year=' || year || '/month=' || month || '/day=' || day AS folder, count(*) AS record_count
FROM flat_changes
GROUP BY ALL
