"""Jobs that publish, catalog, audit and rewrite the lake."""
