"""Structured Streaming ingest jobs over landed statuses and raw feed files."""
