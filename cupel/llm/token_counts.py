"""Per-document token counts for flat token files, which have no index and end each document with a separator.

Files are split into blocks at fixed offsets, so even a single large file is read in parallel. Each task finds the
separators in its blocks with one vectorized comparison. A prefix scan over one summary row per block then gives each
block the start offset of the document that continues into it and the number of preceding documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
)

from cupel.llm.tasks import Batches, map_batches
from cupel.session import get_shuffle_partitions
from cupel.sources.scratch import materialize


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` of the files in `folder`, without reading their contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select(
        col("_metadata.file_path").alias("path"), "length"
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document: `path`, `doc_index` and `first_token` in the file, `n_tokens` and `terminated`.

    `files` has each file's `path`, a URI that every executor can open, and its `length` in bytes. `token_type` is
    the NumPy dtype of a token id. Positions are zero-based, and `n_tokens` excludes the separator.

    Two consecutive separators delimit a document of 0 tokens. Tokens after a file's last separator form a document
    with `terminated` set to false, and trailing bytes of an incomplete token are ignored. An empty file has no
    documents. Duplicate paths count once, using the largest length. Rows with a null `path` or `length` are ignored,
    as are any other columns.
    """
    dtype = np.dtype(token_type)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} doesn't fit into {dtype}")
    file_sizes = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(expr(f"max(length) div {dtype.itemsize}").alias("tokens"))
    )
    block_starts = explode(
        sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    ).alias("start")
    blocks = file_sizes.filter("tokens > 0").select("path", block_starts, "tokens")
    scanned_df = map_batches(
        blocks.repartition(get_shuffle_partitions(files.sparkSession), "path", "start"),
        partial(_find_document_ends, separator, dtype, block_tokens),
        "path string, start long, tokens long, ends array<long>",
    )
    return _merge_block_boundaries(materialize(scanned_df))


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "path",
        "start",
        size("ends").alias("found"),
        array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "path",
        "start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    document_ends = blocks.join(block_offsets, ["path", "start"]).select(
        "*", posexplode("ends").alias("at", "end")
    )
    first_token = coalesce(get("ends", col("at") - 1), "end_before") + 1
    return document_ends.select(
        "path",
        (col("documents_before") + col("at")).alias("doc_index"),
        first_token.alias("first_token"),
        (col("end") - first_token).alias("n_tokens"),
        (col("end") < col("tokens")).alias("terminated"),
    )


def _find_document_ends(
    separator: int, ids: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    """Add each block's document end positions: its separators, plus the end of the file if it is unterminated."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["start"]
            end = min(block["start"] + block_tokens, block["tokens"])
            file_system, path = FileSystem.from_uri(block["path"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    (end - start) * ids.itemsize, start * ids.itemsize
                )
            tokens = np.frombuffer(content, ids, count=end - start)
            ends = start + np.flatnonzero(tokens == separator)
            if end == block["tokens"] and tokens[-1] != separator:
                ends = np.append(ends, end)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )
