"""logloom: usage analytics for an AI assistant and a notebook product on Spark.

The library routes JSON activity logs into partitioned tables and hourly JSON
archives, flattens their varied payloads into uniform views, attributes model
tokens from trace spans to users and prompts, and computes the dashboard and
report metrics as DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
