"""Structured Streaming queries that load continuously arriving data into the warehouse.

Orders can arrive months late, so no query uses a watermark. Results are independent of micro-batch
boundaries and arrival order, and restarting a query neither loses nor duplicates rows.
"""
