"""DataFrame operators: routing, views, token attribution, metrics and reports."""
