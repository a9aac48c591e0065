"""Structured Streaming forms of the ingest, counter, queue and outbox jobs."""
