"""Data quality checks for source files, load outputs and stored tables."""
