"""Column expressions for cells, CSV lines, JSON payloads, seeded sampling, times and metrics."""
