"""Data quality checks for upstream data and stored tables."""
