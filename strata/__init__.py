"""Strata: a bronze, silver and gold lakehouse for warehouse operations, built on PySpark."""

__version__ = "0.1.0"
