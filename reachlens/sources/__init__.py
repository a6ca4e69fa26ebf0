"""Table scans, named tables, export ingest and model storage."""
