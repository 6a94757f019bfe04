"""Data sources and sinks: Parquet folders, keyed tables, landing zone pages and the upstream API."""
