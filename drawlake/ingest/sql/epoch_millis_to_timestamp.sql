-- uses: change_records, images
SELECT change_records.sequence_number, created_at, changed_at
FROM change_records
LEFT JOIN images ON images.sequence_number = change_records.sequence_number AND side = 'new'
