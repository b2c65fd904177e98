-- uses: flat_changes
SELECT sequence_number, COLUMNS('^(metadata|db_item)_') FROM flat_changes
