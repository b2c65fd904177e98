SELECT sequence_number, decode(data, 'replace') AS payload FROM entry_changes
