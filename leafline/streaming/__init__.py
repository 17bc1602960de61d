"""Continuous labelling of packed rows as they arrive."""
