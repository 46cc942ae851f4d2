"""Batch job entry points that take inputs and output locations and persist their results."""
