"""A sales warehouse on PySpark: raw extracts (bronze), clean tables (silver) and a star schema (gold)."""

__version__ = "0.1.0"
