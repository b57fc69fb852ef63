"""Composed jobs.  Each job function takes ``(spark, folder)``, where ``folder`` holds the
input tables as ``<name>.parquet``, and returns its result as a DataFrame."""
