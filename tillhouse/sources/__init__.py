"""Data sources and sinks: delivered files, tables and shared scratch space."""
