"""Restartable Structured Streaming jobs for data loads and alerts."""
