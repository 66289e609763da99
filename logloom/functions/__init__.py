"""Column expressions: JSON payload lookups, resource ids, labels and time."""
