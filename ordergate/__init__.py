"""Data quality gate, reorder model and prediction history for grocery order files, built on Spark."""

__version__ = "0.1.0"
