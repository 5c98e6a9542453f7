"""Small statistical models for planning. Like the reports, each takes ``(spark, data_dir)``."""
