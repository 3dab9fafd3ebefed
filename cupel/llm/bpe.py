"""Shuffle-free byte-pair encoding and decoding of documents.

The tokenizer file, whose size depends only on its vocabulary, is read once and broadcast. Tasks stream each text
through the transducers in `transducer`, so a word of any length takes linear time and a fixed window of symbols.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from cupel.llm.columns import text_bytes, unpack_row, pack_row
from cupel.llm.tasks import map_rows
from cupel.llm.tokenizer import Tokenizer

# Number of token ids passed to the decoder per call.
_DECODE_CHUNK_IDS = 4096


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str | Path,
    special_tokens: bool = True,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each `text` and add its token `ids` and their count `n_tokens`, matching the `tokenizers` library.

    No extra tokens, padding or truncation are applied. Null text is treated as empty, every row is kept, and other
    columns don't affect the result. If `special_tokens` is false, special token strings are encoded as ordinary text.
    With `packed`, `ids` is a binary column of little-endian 32-bit integers instead of an array. `decode_again` also
    adds `decoded`, as `decode_ids` would, but in the same pass.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(Tokenizer(tokenizer_file))

    def encode(text: bytes) -> tuple:
        packed_ids = b"".join(
            tokenizer.value.encode(text.decode(errors="replace"), special_tokens)
        )
        ids = np.frombuffer(packed_ids, "<i4")
        return (
            packed_ids if packed else ids,
            len(ids),
            _decode(tokenizer.value, ids) if decode_again else None,
        )

    result_type = f"struct<ids: {'binary' if packed else 'array<int>'}, n_tokens: long, decoded: string>"
    encoded = documents.select(
        pack_row(), map_rows(spark, encode, result_type, text_bytes()).alias("result")
    )
    output_columns = (
        ["ids", "n_tokens", "decoded"] if decode_again else ["ids", "n_tokens"]
    )
    return unpack_row(encoded, **{name: col("result")[name] for name in output_columns})


def decode_ids(
    df: DataFrame, tokenizer_file: str | Path, readable: bool = False
) -> DataFrame:
    """Decode each row's `ids`, packed or not, into a `decoded` column, matching the `tokenizers` library.

    Special tokens are kept in the output. Null and out-of-vocabulary ids are skipped, and a null `ids` value decodes
    to an empty string. If the tokenizer file has no decoder, the output is the token strings separated by spaces,
    or plain words with `readable`.
    """
    spark = df.sparkSession
    tokenizer = spark.sparkContext.broadcast(Tokenizer(tokenizer_file))

    def decode(ids: bytes | np.ndarray) -> str:
        return _decode(
            tokenizer.value,
            np.frombuffer(ids, "<i4") if isinstance(ids, bytes) else ids,
            readable,
        )

    empty_ids = lit(b"") if dict(df.dtypes)["ids"] == "binary" else array()
    return df.withColumn(
        "decoded", map_rows(spark, decode, "string", coalesce("ids", empty_ids))
    )


def _decode(tokenizer: Tokenizer, ids: np.ndarray, readable: bool = False) -> str:
    decoder = tokenizer.decoder(readable)
    valid_ids = ids[(ids >= 0) & (ids < tokenizer.size)]
    chunks = [
        decoder.feed(valid_ids[start : start + _DECODE_CHUNK_IDS].tolist())
        for start in range(0, len(valid_ids), _DECODE_CHUNK_IDS)
    ]
    return "".join(chunks) + decoder.finish()
