"""Raw line ingestion: validation, typed tables and feed monitoring."""
