"""Data quality jobs for feeds and records."""
