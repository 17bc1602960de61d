"""DataFrame operators: routing, model scoring, quality and label reports."""
