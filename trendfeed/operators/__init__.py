"""DataFrame operators: ingest, responses, reports, chart, table and topic analytics."""
