"""Runnable jobs: each function takes ``(spark, data_dir)``, reads the tables it
needs from ``<data_dir>/<table>.parquet`` and returns its result DataFrame."""
