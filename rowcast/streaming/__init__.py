"""Structured Streaming jobs that ingest, aggregate and monitor messages from a topic."""
