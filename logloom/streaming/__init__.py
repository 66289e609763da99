"""Structured Streaming jobs: routing, archiving, typed extracts and running counts.

Every job reuses the batch operators unchanged; the stateless ones write
through Spark's file sink, whose commit log makes each micro-batch land
exactly once across stops and restarts, and the counting ones keep their
running totals in checkpointed state.
"""
