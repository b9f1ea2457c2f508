"""Pipelines for raw ingestion, cleaned (silver) tables, published (gold) tables and table maintenance."""
