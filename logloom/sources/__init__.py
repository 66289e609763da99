"""Readers and writers for the log tables, the routed tables and the JSON archive."""
