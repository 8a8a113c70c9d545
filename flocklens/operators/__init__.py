"""DataFrame operators: ingest filters, enrichment, users, graph, communities,
vocabularies, topics and feed statistics."""
