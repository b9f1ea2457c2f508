"""Tillhouse: a retail customer data warehouse on Spark, from raw file ingestion to spending reports."""

__version__ = "0.1.0"
