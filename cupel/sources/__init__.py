"""Data sources and storage: input tables, CSV extracts, stored tables and scratch space."""
