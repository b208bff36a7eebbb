"""Data quality checks for landed and stored data."""
