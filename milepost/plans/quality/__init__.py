"""Data quality checks for the report feed and the vehicle tags that produce it."""
