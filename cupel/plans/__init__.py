"""Warehouse pipelines: bronze file ingestion, silver cleansing, and the gold star schema."""
