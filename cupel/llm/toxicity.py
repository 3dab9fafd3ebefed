"""Toxicity classification by multiple-instance learning: train on document labels and score individual sentences.

A logistic model over word and prefix features gives the probability that a sentence is toxic. It is measured relative
to a sentence with no predictive features, so length alone never makes a text toxic. A document is clean only if all
its sentences are, so its score is the noisy-or `1 - (1 - leak) × Π(1 - sentence score)`, where the leak accounts for
labels that no sentence explains. Maximizing the likelihood of the document labels attributes each label to
individual sentences, so the trained model can also locate the offending ones.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, when, xxhash64

from cupel.llm.columns import text_bytes, unpack_row, pack_row
from cupel.llm.hashing import code_points, span_hashes
from cupel.llm.tasks import Batches, map_batches, map_rows
from cupel.sources.scratch import (
    materialize,
    materialize_temporarily,
    create_literal_df,
)

# Features are the full word and its prefixes of these lengths, so inflected forms share features.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_FEATURE_BITS = 24
_SENTENCE_ENDS = ".!?\n…。！？"

# Chunks end at a sentence boundary, or failing that a word boundary. A sentence longer than a chunk counts as several.
_CHUNK_PATTERN = re.compile(
    rf".{{1,65536}}(?:[{_SENTENCE_ENDS}]|\Z)|.{{1,65536}}\s|.{{65536}}", re.DOTALL
)

# Feature selection thresholds: minimum lift in toxic documents and minimum log-likelihood ratio.
_MIN_LIFT = 1.5
_MIN_EVIDENCE = 2.5
# L1 penalty, in log-likelihood per unit of weight, and optimizer settings.
_L1_PENALTY = 0.5
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
# The logit of a sentence with no predictive features, and the initial logit of the leak.
_BIAS = -4.0
_INITIAL_LEAK_LOGIT = -6.0
# Per-row overhead counted against the sample's byte budget, in addition to the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted hashed `features`, their `weights`, and the `leak` logit."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    @cached_property
    def known(self) -> "_FeatureSet":
        """An index for fast feature lookups, built lazily in each process."""
        return _FeatureSet(self.features)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Train a model on the documents in `labels` (`doc_id`, and `toxic` as 0 or 1), using only text features.

    The model is fitted on at most `max_rows` ids and `max_bytes`, drawn by `sample_labelled_documents`. Texts are
    processed on the executors, and only occurrences of the few selected features are collected to the driver.
    Without toxic examples, all scores are near 0.
    """
    sample = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    features = _select_features(sample)
    initial_model = ToxicityModel(
        features, np.zeros(len(features)), _INITIAL_LEAK_LOGIT
    )
    result_type = "struct<sentences: int, holder: array<int>, feature: array<int>>"
    occurrences = map_rows(
        sample.sparkSession,
        partial(_find_feature_occurrences, initial_model),
        result_type,
        col("text"),
    )
    examples = sample.select(
        "doc_id",
        xxhash64("text").alias("tie"),
        "toxic",
        "stands_for",
        occurrences.alias("found"),
    )
    return _fit(
        initial_model,
        examples.toArrow()
        .flatten()
        .sort_by([("doc_id", "ascending"), ("tie", "ascending")]),
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Draw a stratified sample by id hash: at most `max_rows` ids and `max_bytes` of whole texts, half per class.

    Each row has a `toxic` label and a `stands_for` sample weight that restores the true class proportions. Null ids
    and labels are ignored. An id with conflicting labels is toxic, and its label applies to all its texts. The corpus
    texts are scanned only once, no matter how often the sample is read.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    texts = documents.select("doc_id", text_bytes().alias("text"))
    id_hash = xxhash64("doc_id")
    with materialize_temporarily(
        documents.select("doc_id").distinct().join(doc_labels, "doc_id")
    ) as labelled:
        class_counts = labelled.groupBy("toxic").count().collect()
        strata = [
            labelled.filter(condition).orderBy(id_hash).limit(max_rows // 2)
            for condition in ("toxic", "NOT toxic")
        ]
        candidates = materialize(
            texts.join(broadcast(strata[0].union(strata[1])), "doc_id")
        )

    sizes = candidates.groupBy("toxic", "doc_id").agg(
        F.sum(F.length("text") + _ROW_BYTES).alias("bytes")
    )
    sorted_sizes = sorted(sizes.select(id_hash, "*").collect())
    selected = []
    class_weights = {}
    for toxic, class_count in class_counts:
        ids = list(
            _take_within_budget(
                [(row.doc_id, row.bytes) for row in sorted_sizes if row.toxic == toxic],
                max_bytes // 2,
            )
        )
        selected += [(doc_id, toxic) for doc_id in ids]
        class_weights[toxic] = class_count / max(len(ids), 1)
    selected_df = create_literal_df(documents.sparkSession, selected, doc_labels.schema)
    sample = candidates.join(broadcast(selected_df), ["doc_id", "toxic"])
    sample_weight = when(col("toxic"), class_weights.get(True, 1.0)).otherwise(
        class_weights.get(False, 1.0)
    )
    return sample.withColumn(
        "stands_for", sample_weight / min(class_weights.values(), default=1.0)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a `score` from 0 to 1, a `toxic` flag and the `offending` sentences to each row, without a shuffle.

    A text is toxic if its score is at least `threshold`. The offending sentences are the smallest set whose removal
    would bring it below the threshold. Each has zero-based `start` and `end` character offsets and its own `score`.
    A null or empty text has no sentences, so its score is the model's leak. All rows are kept, and only the text
    affects the result.
    """
    spark = documents.sparkSession
    # Safe to broadcast: the model has at most one weight per hashed feature, regardless of the training set size.
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"
    prediction = map_rows(
        spark,
        lambda text: _score_text(broadcast_model.value, text, threshold),
        result_type,
        text_bytes(),
    )
    score = col("judged.score")
    return unpack_row(
        documents.select(pack_row(), prediction.alias("judged")),
        score=score,
        toxic=score >= threshold,
        offending=col("judged.offending"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, leaving the others unchanged."""
    return unpack_row(
        score_toxicity(documents.select("text", pack_row()), model, threshold).filter(
            "NOT toxic"
        )
    )


def _fit(initial_model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Maximize the likelihood of the example labels using projected Adam.

    Weights are non-negative, so no word can offset a toxic one, and the L1 penalty leaves most of them at 0.
    """
    toxic, sample_weights, sentence_counts = (
        examples[name].to_numpy() for name in ("toxic", "stands_for", "found.sentences")
    )
    sentence_lists, feature_lists = (
        examples[name].combine_chunks() for name in ("found.holder", "found.feature")
    )
    doc_idx = np.repeat(np.arange(len(toxic)), sentence_counts)
    feature_idx = feature_lists.flatten().to_numpy()
    sentence_idx = sentence_lists.flatten().to_numpy() + np.repeat(
        np.cumsum(sentence_counts) - sentence_counts, sentence_lists.value_lengths()
    )

    params = np.append(initial_model.weights, initial_model.leak)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, leak = params[:-1], params[-1]
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        hazards = _hazard(leak) + np.bincount(
            doc_idx, _sentence_hazard(weight_sums), len(toxic)
        )
        # Gradient of the negative log-likelihood with respect to each document's hazard, -log(1 - score).
        hazard_grads = sample_weights * np.where(
            toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        sentence_grads = hazard_grads[doc_idx] * _sigmoid(_BIAS + weight_sums)
        weight_grads = (
            np.bincount(feature_idx, sentence_grads[sentence_idx], len(weights))
            + _L1_PENALTY
        )
        gradient = np.append(weight_grads, hazard_grads.sum() * _sigmoid(leak))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        initial_model.features[weights > 0], weights[weights > 0], float(params[-1])
    )


@dataclass(frozen=True)
class _SentenceBatch:
    """Offsets and hashed `features` for a batch of sentences. `holder` is the sentence index of each feature."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    holder: np.ndarray


def _iter_sentences(text: bytes) -> Iterator[_SentenceBatch]:
    """Yield one batch of sentences per chunk of text, skipping sentences without words."""
    lowercase_table, is_sentence_end = _character_tables()
    for chunk in _CHUNK_PATTERN.finditer(text.decode(errors="replace")):
        characters = np.minimum(code_points(chunk[0]), len(lowercase_table) - 1).astype(
            np.intp
        )
        letters = lowercase_table[characters]
        word_boundaries = np.flatnonzero(
            np.diff(np.concatenate([[False], letters > 0, [False]]))
        )
        starts, ends = word_boundaries[::2], word_boundaries[1::2]
        sentence_ends = np.append(
            np.flatnonzero(is_sentence_end[characters]) + 1, len(characters)
        )
        sentence_end_by_word = sentence_ends[
            np.searchsorted(sentence_ends, starts, side="right")
        ]
        is_first_word = np.diff(sentence_end_by_word, prepend=0) != 0

        stemmed_idx = [
            np.flatnonzero(ends - starts > length) for length in _STEM_LENGTHS
        ]
        word_idx = np.concatenate([np.arange(len(starts)), *stemmed_idx])
        span_ends = np.concatenate(
            [
                ends,
                *(
                    starts[idx] + n
                    for idx, n in zip(stemmed_idx, _STEM_LENGTHS, strict=True)
                ),
            ]
        )
        features = (
            span_hashes(letters, starts[word_idx], span_ends) >> (64 - _FEATURE_BITS)
        ).astype(np.int32)
        offset = chunk.start()
        yield _SentenceBatch(
            offset + starts[is_first_word],
            offset + sentence_end_by_word[is_first_word],
            features,
            (np.cumsum(is_first_word) - 1)[word_idx],
        )


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the features that are significantly overrepresented in the sample's toxic documents."""
    batch_counts = map_batches(
        sample.select("text", "toxic"),
        _count_document_frequencies,
        "feature int, holders long, toxic long",
    )
    sums = F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    with materialize_temporarily(batch_counts.groupBy("feature").agg(*sums)) as counts:
        total_count, toxic_count = counts.agg(*sums).fillna(0).first()
        expected = (toxic_count + 1) / (total_count + 2)
        observed = col("toxic") / col("holders")
        clean_term = coalesce(
            (1 - observed) * log((1 - observed) / (1 - expected)), lit(0.0)
        )
        log_likelihood_ratio = col("holders") * (
            observed * log(observed / expected) + clean_term
        )
        meets_min_lift = observed * (1 - expected) >= _MIN_LIFT * expected * (
            1 - observed
        )
        selected = counts.filter(
            meets_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield each feature's document frequency per batch, both overall and among toxic documents."""
    for batch in batches:
        chunk_features = (
            [sentences.features for sentences in _iter_sentences(text)]
            for text in batch["text"].to_pylist()
        )
        doc_features = [
            np.unique(np.concatenate([np.zeros(0, np.int32), *features]))
            for features in chunk_features
        ]
        features, inverse, doc_counts = np.unique(
            np.concatenate(doc_features), return_inverse=True, return_counts=True
        )
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), list(map(len, doc_features))
        )
        toxic_counts = np.bincount(inverse[is_toxic], minlength=len(features))
        yield pa.record_batch(
            {"feature": features, "holders": doc_counts, "toxic": toxic_counts}
        )


def _find_feature_occurrences(
    model: ToxicityModel, text: bytes
) -> tuple[int, list[int], list[int]]:
    """Return the number of sentences with a model feature, and each occurrence's sentence and feature index.

    Sentence indices count only the sentences that contain a model feature.
    """
    sentence_count = 0
    sentence_indices = []
    feature_indices = []
    for sentences in _iter_sentences(text):
        sentence_idx, feature_idx = model.known.occurrences(sentences)
        matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        sentence_indices += (sentence_count + sentence_idx).tolist()
        feature_indices += feature_idx.tolist()
        sentence_count += len(matched_sentences)
    return sentence_count, sentence_indices, feature_indices


class _FeatureSet:
    """Sorted features with a boolean lookup table over the hash space for constant-time membership tests."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._is_member = np.zeros(1 << _FEATURE_BITS, bool)
        self._is_member[features] = True

    def occurrences(self, sentences: _SentenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of a feature in this set."""
        positions = np.flatnonzero(self._is_member[sentences.features])
        return sentences.holder[positions], np.searchsorted(
            self._features, sentences.features[positions]
        )


def _score_text(
    model: ToxicityModel, text: bytes, threshold: float
) -> tuple[float, list[tuple[int, int, float]]]:
    parts = [np.zeros((3, 0))]
    for sentences in _iter_sentences(text):
        sentence_idx, feature_idx = model.known.occurrences(sentences)
        weight_sums = np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences.starts)
        )
        parts.append([sentences.starts, sentences.ends, _sentence_hazard(weight_sums)])
    starts, ends, hazards = np.hstack(parts)
    total_hazard = _hazard(model.leak) + hazards.sum()
    descending_idx = np.argsort(-hazards, kind="stable")
    hazard_before_removal = (
        total_hazard - np.cumsum(hazards[descending_idx]) + hazards[descending_idx]
    )
    offending_idx = np.sort(
        descending_idx[-np.expm1(-hazard_before_removal) >= threshold]
    )
    return -np.expm1(-total_hazard), [
        (int(starts[i]), int(ends[i]), -np.expm1(-hazards[i])) for i in offending_idx
    ]


def _take_within_budget(sizes: Sequence[tuple[int, int]], budget: int) -> Iterator[int]:
    """Yield ids in order, skipping any whose size exceeds the remaining `budget`."""
    for doc_id, size in sizes:
        if size <= budget:
            budget -= size
            yield doc_id


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables by code point: the lowercase form (0 if not alphanumeric) and a sentence-end flag."""
    characters = [chr(code_point) for code_point in range(0x20001)]
    lowercase_table = np.array(
        [
            ord(character.lower()[0]) if character.isalnum() else 0
            for character in characters
        ],
        np.uint32,
    )
    return lowercase_table, np.array(
        [character in _SENTENCE_ENDS for character in characters]
    )


def _hazard(logit: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logit)


def _sentence_hazard(weight_sums: np.ndarray) -> np.ndarray:
    return _hazard(_BIAS + weight_sums) - _hazard(_BIAS)


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_hazard(logit))
