"""Data quality checks on source exports and on rows the pipeline modifies, drops or duplicates."""
