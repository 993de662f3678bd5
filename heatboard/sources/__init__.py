"""Data sources and sinks: input tables, feeds, export files and persisted tables."""
