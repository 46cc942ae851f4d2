"""Data sources and sinks: tables, CSV folders, saved models and run stores."""
