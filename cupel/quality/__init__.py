"""Read-only data quality checks and profiling for raw and cleaned data. Violations never alter or block a load."""
