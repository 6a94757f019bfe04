"""Incremental refresh planning: determine which events can still change and need to be refetched."""
