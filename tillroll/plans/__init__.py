"""Ready-made retail jobs. Each ``job(spark, data_dir)`` reads the source tables from ``data_dir``."""
