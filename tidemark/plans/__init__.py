"""Whole jobs over a folder of tables.

Every job function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
the raw tables as ``<name>.parquet``: ``txn_lines`` and ``product_lines``
(delimited text lines with file name and line number), ``gh_events`` (the
loaded event archive), ``archive_lines`` (raw JSON lines of unloaded hourly
files) and ``staff_logins`` (the allowlist).  The DataFrame-level functions
they are built from live next to them and take DataFrames.
"""
