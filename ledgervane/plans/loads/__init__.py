"""Jobs that ingest landed files and database tables into typed warehouse tables."""
