-- uses: flat_changes
SELECT * EXCLUDE (sequence_number) FROM flat_changes
