"""Jobs that run the operators on the tables in a data directory, using the corpus build settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `conversations` (conv_id, turn, role, text). Large output values are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from cupel.llm.bpe import encode_texts
from cupel.llm.chat import render_perspectives
from cupel.llm.columns import text_bytes
from cupel.llm.embeddings import find_near_duplicate_vectors
from cupel.llm.mixing import MixPlan, plan_mix
from cupel.llm.passages import find_repeated_passages
from cupel.llm.sharding import assign_shards, assign_slots, build_uniform_layout
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.toxicity import score_toxicity, train_toxicity_model
from cupel.sources.inputs import table_path
from cupel.sources.scratch import materialize

# Sampling weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def plan_corpus_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, weighted by `SOURCE_WEIGHTS` and capped at two epochs per document."""
    weight = lit(list(SOURCE_WEIGHTS))[
        (col("source_rank") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return plan_mix(documents, weight, total_share=1.5, max_epochs=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents, returning removal counts and a digest of the remaining text."""
    deduplicated_df = find_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, from a model trained without held-out labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
        "offending",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML from each participant's perspective, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `plan_corpus_mix` samples from each document, with its source's size and target."""
    mix = plan_corpus_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its component and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would map to with `shards + 1` shards."""
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_slots(
        materialize(assign_shards(sized_df, build_uniform_layout(shards)))
    )
    return assign_shards(
        sharded_df, build_uniform_layout(shards + 1), name="grown_shard"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = encode_texts(
        documents, resolve_tokenizer_file(tokenizer_dir), packed=True, decode_again=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
