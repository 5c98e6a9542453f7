"""Read-only reports over the star schema.

Each report takes ``(spark, data_dir)``. If ``data_dir`` is a lakehouse, the stored tables are
read; if it is a raw data directory, they are derived on the fly. Unless documented otherwise,
null keys form their own group, all order statuses are included, and values are not rounded.
"""
