"""Incremental loads: apply CRM change batches to stored tables and preserve state that full reloads would lose.

Every change is a single commit, and reapplying a batch is idempotent.
"""
