"""Structured Streaming entry points: batch jobs triggered by new data, and live aggregates."""
