"""Data sources and sinks: schema definitions, tables with atomic commits, the raw data lake, JSON and CSV files."""
