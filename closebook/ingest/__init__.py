"""Jobs that ingest source data into persisted tables and keep them up to date."""
