-- uses: flat_changes
SELECT sequence_number, COLUMNS('^(validationSummary|shipping)_') FROM flat_changes
