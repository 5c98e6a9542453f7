"""Data sources and sinks: raw exports, CSV files and lakehouse tables."""
