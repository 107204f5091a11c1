"""Data quality checks on the raw feeds before a load and on the star schema after it."""
