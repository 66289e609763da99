"""Named queries: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<name>.parquet``.  Every query
sets the session time zone to UTC, because calendar days and clock labels are
defined in UTC.
"""
