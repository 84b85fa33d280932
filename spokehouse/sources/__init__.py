"""Reading source tables, CSV seed ingest with validation, and the warehouse table store."""
