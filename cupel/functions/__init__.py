"""Column expressions for cleansing rules and data quality checks.

All of them use only built-in Spark functions, so they benefit from code generation.
"""
