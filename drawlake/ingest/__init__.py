"""Jobs that flatten the raw feeds into the staging zone of the lake."""
