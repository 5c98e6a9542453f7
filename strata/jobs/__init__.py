"""Batch jobs that write tables: full loads, incremental loads and maintenance."""
