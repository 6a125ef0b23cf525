"""Data sources and sinks: input datasets, CSV folders, stored tables and databases."""
