-- uses: flat_changes
SELECT sequence_number, year, month, day FROM flat_changes
