"""Jobs that ingest feeds and files into typed tables."""
