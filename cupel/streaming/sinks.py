"""Idempotent sinks that write micro-batches to tables exactly once.

Spark replays a micro-batch if the query stopped before checkpointing its completion. Each commit is therefore
labelled with its batch ID, so a replayed batch either overwrites its earlier output or is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.sources.tables import Table

COMPACT_AFTER_BATCHES = 100

_BATCH_LABEL_PREFIX = "batch-"


def append_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    merge_after: int = COMPACT_AFTER_BATCHES,
) -> None:
    """Append a micro-batch as its own part. Earlier batches are compacted periodically to avoid small files."""
    prior_labels = [
        label
        for label in table.parts()
        if label.startswith(_BATCH_LABEL_PREFIX) and label != _batch_label(batch_id)
    ]
    if len(prior_labels) >= merge_after:
        table.replace_parts(
            table.read(prior_labels), f"before-{batch_id}", outdated=prior_labels
        )
    table.replace_parts(rows, _batch_label(batch_id))


def merge_batch_totals(
    table: Table, totals_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch's totals to the stored totals by `keys`. The whole table is rewritten, so it must be small."""
    if _batch_label(batch_id) in table.parts():
        return
    sums = [F.sum(name).alias(name) for name in table.schema.names if name not in keys]
    table.replace(
        totals_df.unionByName(table.read()).groupBy(*keys).agg(*sums),
        _batch_label(batch_id),
    )


def _batch_label(batch_id: int) -> str:
    return f"{_BATCH_LABEL_PREFIX}{batch_id}"
