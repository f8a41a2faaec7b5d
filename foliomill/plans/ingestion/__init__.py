"""Ingestion jobs: load raw tables, ingest prices and merge restatements."""
