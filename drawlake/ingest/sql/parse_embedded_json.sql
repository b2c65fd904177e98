-- uses: images
SELECT
    entry_changes.sequence_number,
    json_valid(shipping) AND regexp_matches(shipping, '^\s*\{') AS shipping_parsed,
    json_valid(validationSummary) AND regexp_matches(validationSummary, '^\s*\{') AS validationSummary_parsed
FROM entry_changes
LEFT JOIN images ON images.sequence_number = entry_changes.sequence_number AND side = 'new'
