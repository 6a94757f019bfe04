"""Convert paginated JSON and nested records into flat, typed rows."""
