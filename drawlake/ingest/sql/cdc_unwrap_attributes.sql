-- uses: images
SELECT entry_changes.sequence_number, unnest(plain)
FROM entry_changes
LEFT JOIN images ON images.sequence_number = entry_changes.sequence_number AND side = 'new'
