"""Data sources and sinks: tables, CSV files, topics and saved models."""
