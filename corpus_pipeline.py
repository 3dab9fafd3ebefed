"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the
input schema. Null and empty texts pass the filter, are treated as duplicates of each other, and are dropped during
mixing. Identical rows are also duplicates, while distinct texts with the same id or a null id are all retained.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from cupel.llm.bpe import encode_texts
from cupel.llm.jobs import (
    plan_corpus_mix,
    is_held_out,
    read_table,
    resolve_tokenizer_file,
)
from cupel.llm.mixing import apply_mix
from cupel.llm.passages import remove_repeated_passages
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.toxicity import drop_toxic, train_toxicity_model
from cupel.sources.scratch import IterationCheckpointer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the data directory's labelled documents and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that already appear in an earlier document."""
    return _update_char_counts(remove_repeated_passages(docs, min_length=50))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count."""
    return _update_char_counts(apply_mix(docs, plan_corpus_mix(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded text."""
    encoded = encode_texts(
        docs.select("doc_id", "source", "text"),
        resolve_tokenizer_file(),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        "source",
        "n_tokens",
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", strip_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's documents, checkpointing each stage's output to Parquet.

    Each checkpoint is deleted once the next is written, so shared storage holds at most two at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
