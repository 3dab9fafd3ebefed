"""Unsupervised probabilistic record linkage for customers.

Implements the model of Fellegi and Sunter (1969). Two records are compared field by field, and each outcome is
weighted by how much more likely it is for a match than for a non-match. Agreement on a rare name carries more
weight than agreement on a common one. Non-match outcome probabilities (u) are counted from the data; match
outcome probabilities (m) and the number of matches are estimated by expectation maximization.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    greatest,
    isnull,
    lead,
    least,
    levenshtein,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    overlay,
    pmod,
    regexp_replace,
    reverse,
    rint,
    row_number,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from cupel.functions.dates import date_to_number, date_literal
from cupel.functions.faults import EARLIEST_BIRTHDATE
from cupel.functions.text import UNKNOWN
from cupel.matching.duplicates import with_clusters
from cupel.operators.joins import lookup_join
from cupel.operators.shaping import union_by_name
from cupel.operators.similarity import find_similar_text_pairs
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize

log = logging.getLogger(__name__)

FIELDS = ("first_name", "last_name", "birthdate", "gender", "country")
# Names are entered manually, so allow typos of up to this many edits.
_NAMES = ("first_name", "last_name")
_MAX_TYPO_EDITS = 2
# Birthdates are compared as the digits yyyyMMdd.
_DATE_DIGITS = 8

# The outcomes of comparing one field. A missing value is not evidence for or against a match.
SAME, CLOSE, DIFFERENT, MISSING = range(4)

_RANDOM_GROUP_SIZE = 100
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinkageModel:
    """Models the log odds of a match as `prior` plus `weights[field, outcome]` plus the pair's rarity."""

    prior: float
    weights: np.ndarray

    def odds(self) -> Column:
        """Return the match odds for a pair with one outcome column per field and a `rarity` column."""
        log_odds = col("rarity") + self.prior
        for name, weights in zip(FIELDS, self.weights.tolist(), strict=True):
            log_odds += lit(weights)[col(name)]
        return exp(log_odds)


def extract_match_attributes(customers: DataFrame) -> DataFrame:
    """Return one row per id in the customer dimension, with blank, unknown and placeholder values set to null."""

    def clean_name(column: str) -> Column:
        return nullif(regexp_replace(column, r"^\h+|\h+$", ""), lit(""))

    attributes = {
        "first_name": clean_name("first_name"),
        "last_name": clean_name("last_name"),
        "birthdate": when(
            col("birthdate") >= date_literal(EARLIEST_BIRTHDATE), col("birthdate")
        ),
        "gender": nullif("gender", lit(UNKNOWN)),
        "country": nullif("country", lit(UNKNOWN)),
        "create_date": col("create_date"),
    }
    return customers.groupBy("customer_id").agg(
        *(F.max(value).alias(column) for column, value in attributes.items())
    )


def compute_match_probabilities(customers: DataFrame) -> DataFrame:
    """Return candidate pairs `id_a`, `id_b` with their match `probability`.

    Expects the materialized output of `extract_match_attributes`. Identical records are deduplicated under their
    smallest id, so even many duplicates add at most one pair each and don't inflate the frequency of their name.
    """
    normalized_columns = {name: lower(name) for name in FIELDS} | {
        "birthdate": date_to_number("birthdate").cast("string")
    }
    normalized = customers.withColumns(normalized_columns)
    records = materialize(
        normalized.groupBy(*FIELDS).agg(
            F.min("customer_id").alias("id"), count("*").alias("copies")
        )
    )
    record_count = records.count()
    comparisons = materialize(
        _compare_pairs(_generate_candidate_pairs(records), records, record_count)
    )
    model = _fit(
        comparisons.filter("bearers = 1"),
        _compare_random_pairs(records, record_count),
        record_count,
    )
    scored = _with_probability(comparisons.withColumn("odds", model.odds()))

    # A duplicated record was compared with itself, which gives the probability for each of its duplicates.
    join_key = to_json(struct(*FIELDS)).alias("content")
    duplicated = records.filter(col("copies") > 1).select(
        col("id").alias("id_a"), join_key
    )
    duplicated = materialize(
        duplicated.join(scored.filter("id_a = id_b").drop("id_b"), "id_a")
    )
    duplicate_pairs = lookup_join(
        normalized.select(col("customer_id").alias("id_b"), join_key),
        duplicated,
        "content",
        "inner",
    )
    return materialize(
        scored.unionByName(duplicate_pairs.drop("content")).filter("id_a <> id_b")
    )


def build_master_records(customers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each customer with its cluster of `matches`, highest match probability and merged cluster attributes.

    Each attribute is taken from the latest record in the cluster where it is not null.
    """
    members = materialize(
        with_clusters(customers, "customer_id", matches.select("id_a", "id_b"))
    )
    recency = struct("create_date", "customer_id")
    merged = (
        members.filter(col("cluster_size") > 1)
        .groupBy("master_id")
        .agg(
            *(
                max_by(name, when(col(name).isNotNull(), recency)).alias(
                    f"merged_{name}"
                )
                for name in FIELDS
            )
        )
    )
    max_probabilities = (
        matches.select(
            explode(array("id_a", "id_b")).alias("customer_id"), "probability"
        )
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    return (
        lookup_join(members, materialize(merged), "master_id")
        .join(max_probabilities, "customer_id", "left")
        .select(
            "customer_id",
            "master_id",
            "cluster_size",
            "match_probability",
            *(coalesce(f"merged_{name}", name).alias(name) for name in FIELDS),
        )
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate record pairs by blocking, with each field as `<field>_a` and `<field>_b`.

    Candidates have names at most a typo apart and the same or a missing birthdate, or identical names and
    birthdates a typo apart. Side b represents `bearers` records, of which `id_b` is the smallest id.
    """
    named = records.dropna(subset=list(_NAMES)).withColumns(
        {"name": _full_name(), "bearers": lit(1)}
    )
    blocking_rules = [
        _block_on_same_birthdate,
        _block_on_birthdate_typo,
        _block_on_missing_birthdate,
    ]
    return union_by_name(
        run_concurrently(records.sparkSession, lambda rule: rule(named), blocking_rules)
    )


def _block_on_same_birthdate(named: DataFrame) -> DataFrame:
    keyed = named.dropna(subset="birthdate").withColumn(
        "text", concat("birthdate", "name")
    )
    duplicate_keys = (
        keyed.groupBy("text")
        .agg(F.sum("copies").alias("people"))
        .filter(col("people") > 1)
    )
    text_pairs = find_similar_text_pairs(
        keyed, "text", exact_prefix=_DATE_DIGITS
    ).union(duplicate_keys.select("text", "text"))
    return _expand_text_pairs(text_pairs, keyed, keyed).filter(
        (col("text_a") < col("text_b")) | _is_ordered_or_duplicate_pair()
    )


def _block_on_birthdate_typo(named: DataFrame) -> DataFrame:
    keyed = named.dropna(subset="birthdate").withColumn(
        "text", concat(md5("name"), "birthdate")
    )
    pairs = _expand_text_pairs(
        find_similar_text_pairs(keyed, "text", exact_prefix=32), keyed, keyed
    )
    return pairs.filter(_is_date_typo(col("birthdate_a"), col("birthdate_b")))


def _block_on_missing_birthdate(named: DataFrame) -> DataFrame:
    """Generate pairs where side a has no birthdate.

    Records that differ only in birthdate are indistinguishable to side a, so they are compared as one group.
    """
    grouped = named.groupBy(
        "name", *_NAMES, "gender", "country", isnull("birthdate").alias("undated")
    ).agg(
        *(F.min(name).alias(name) for name in ("id", "birthdate", "copies")),
        count("*").alias("bearers"),
    )
    keyed = materialize(grouped.withColumn("text", col("name")))
    undated = keyed.filter("undated")
    similar_names = materialize(find_similar_text_pairs(keyed, "text"))
    text_pairs = similar_names.union(similar_names.select("text_b", "text_a")).union(
        undated.select("text", "name").distinct()
    )
    return _expand_text_pairs(text_pairs, undated, keyed).filter(
        ~col("undated_b") | _is_ordered_or_duplicate_pair()
    )


def _expand_text_pairs(
    pairs: DataFrame, records_a: DataFrame, records_b: DataFrame
) -> DataFrame:
    """Expand `text_a`, `text_b` pairs into record pairs by joining each side on its text."""
    for side, records in (("a", records_a), ("b", records_b)):
        suffixed = records.toDF(*(f"{name}_{side}" for name in records.columns))
        pairs = lookup_join(suffixed, materialize(pairs), f"text_{side}", "inner")
    return pairs


def _is_ordered_or_duplicate_pair() -> Column:
    return (col("id_a") < col("id_b")) | (
        (col("id_a") == col("id_b")) & (col("copies_a") > 1)
    )


def _is_date_typo(a: Column, b: Column) -> Column:
    """Return whether the dates differ by one digit or by a transposition of adjacent digits."""
    transpositions = (
        overlay(a, reverse(substring(a, pos, 2)), pos) for pos in range(1, _DATE_DIGITS)
    )
    return (levenshtein(a, b) == 1) | array_contains(array(*transpositions), b)


def _with_probability(pairs: DataFrame) -> DataFrame:
    """Convert `odds` to a `probability`, accounting for competing candidates.

    A record without a birthdate can match only one of several candidates with different birthdates. Each competing
    candidate (`rival`) lowers the probability of the others, so a name that fits several equally well links to none.
    """
    odds = col("odds")
    record_window = Window.partitionBy("id_a")
    is_best_for_candidate = (
        row_number().over(
            Window.partitionBy("id_a", "rival").orderBy(odds.desc(), "id_b")
        )
        == 1
    )
    candidates = pairs.withColumn(
        "claim", when(col("rival").isNotNull() & is_best_for_candidate, odds)
    )
    total_odds = F.sum(col("claim") * col("bearers")).over(record_window)
    candidate_odds = when(
        isnull("rival"), F.max("claim").over(record_window)
    ).otherwise(F.max("claim").over(Window.partitionBy("id_a", "rival")))
    competing_odds = greatest(total_odds - candidate_odds, lit(0.0))
    return candidates.select(
        "id_a", "id_b", (odds / (1 + odds + competing_odds)).alias("probability")
    )


def _compare_field(name: str, a: Column, b: Column) -> Column:
    outcome = when(a.isNull() | b.isNull(), MISSING).when(a == b, SAME)
    if name in _NAMES:
        outcome = outcome.when(levenshtein(a, b) <= _MAX_TYPO_EDITS, CLOSE)
    elif name == "birthdate":
        outcome = outcome.when(_is_date_typo(a, b), CLOSE)
    return outcome.otherwise(DIFFERENT).alias(name)


def _prefix_with_field(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value)


def _compare_pairs(
    pairs: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Compute each pair's outcome per field and its `rarity`, the negative log probability of its shared values.

    First and last names can be correlated, so the rarity of a full name is capped using the number of other people
    with that name, estimated from distinct birthdates.
    """
    values = array(*(_prefix_with_field(name, col(name)) for name in FIELDS))
    frequencies = (
        records.select(explode(values).alias("value")).groupBy("value").count()
    )
    by_full_name = records.dropna(subset=list(_NAMES)).groupBy(
        _prefix_with_field("name", _full_name()).alias("value")
    )
    name_frequencies = by_full_name.agg(
        (count_distinct("birthdate") - 2).alias("count")
    ).filter("count > 0")

    column_pairs = {
        name: (col(f"{name}_a"), col(f"{name}_b")) for name in (*FIELDS, "name")
    }
    candidate_key = when(col("bearers_b") == 1, col("birthdate_b")).otherwise(
        concat(lit("group "), "id_b")
    )
    agreements = pairs.select(
        "id_a",
        "id_b",
        col("bearers_b").alias("bearers"),
        when(isnull("birthdate_a"), candidate_key).alias("rival"),
        *(_compare_field(name, *column_pairs[name]) for name in FIELDS),
        explode(
            array(
                *(
                    when(a == b, _prefix_with_field(name, a))
                    for name, (a, b) in column_pairs.items()
                )
            )
        ).alias("value"),
    )

    def sum_rarity(*names: str) -> Column:
        return F.sum(
            when(
                substring_index("value", "=", 1).isin(*names),
                F.log(record_count / col("count")),
            )
        )

    terms = least(sum_rarity(*_NAMES), sum_rarity("name")), sum_rarity(
        *(name for name in FIELDS if name not in _NAMES)
    )
    rarity = sum(coalesce(term, lit(0.0)) for term in terms).alias("rarity")
    with_frequencies = lookup_join(
        materialize(agreements),
        materialize(frequencies.union(name_frequencies)),
        "value",
    )
    return with_frequencies.groupBy("id_a", "id_b", "bearers", "rival", *FIELDS).agg(
        rarity
    )


def _full_name() -> Column:
    return concat_ws(" ", *_NAMES)


def _compare_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Return comparison outcomes for random pairs, pairing each record with the next in a small hash bucket."""
    bucket_window = Window.partitionBy(
        pmod(xxhash64("id"), lit(record_count // _RANDOM_GROUP_SIZE + 1))
    ).orderBy("id")
    return records.select(
        *(
            _compare_field(name, col(name), lead(name).over(bucket_window))
            for name in FIELDS
        )
    )


def _fit(
    comparisons: DataFrame, random_comparisons: DataFrame, record_count: int
) -> LinkageModel:
    """Fit the model by EM on counts of outcome patterns, whose number is bounded by the outcomes, not the customers."""
    pattern_counts = _count_patterns(
        comparisons.select(*FIELDS, rint("rarity").alias("rarity"))
    )
    outcomes = pattern_counts[:, : len(FIELDS)].astype(int)
    rarity = pattern_counts[:, -2]
    pair_counts = pattern_counts[:, -1]
    random_counts = _count_patterns(random_comparisons)
    u_probabilities = _estimate_outcome_probabilities(
        random_counts[:, : len(FIELDS)].astype(int), random_counts[:, -1]
    )
    total_pairs = record_count * (record_count - 1) / 2

    # Initialize every candidate pair with a 50% match probability.
    match_counts = pair_counts / 2
    for _ in range(_MAX_ITERATIONS):
        prior = np.log(
            (match_counts.sum() + 1) / (total_pairs - match_counts.sum() + 1)
        )
        weights = np.log(
            _estimate_outcome_probabilities(outcomes, match_counts) / u_probabilities
        )
        # Non-matches agree as often as the shared value occurs, which the rarity term already accounts for.
        weights[:, SAME] += np.log(u_probabilities[:, SAME])
        log_odds = (
            prior + rarity + weights[np.arange(len(FIELDS)), outcomes].sum(axis=1)
        )
        previous_counts = match_counts
        match_counts = pair_counts / (1 + np.exp(-log_odds))
        if np.allclose(match_counts, previous_counts):
            break
    else:
        log.warning(
            "the linkage model had not settled after %d iterations", _MAX_ITERATIONS
        )
    return LinkageModel(float(prior), weights)


def _count_patterns(patterns: DataFrame) -> np.ndarray:
    """Collect the distinct rows into a matrix, with their counts in the last column."""
    counts = patterns.groupBy(*patterns.columns).count()
    return np.array(sorted(counts.collect()), dtype=float).reshape(
        -1, len(counts.columns)
    )


def _estimate_outcome_probabilities(
    outcomes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Estimate smoothed outcome probabilities per field over pairs where it is present. `MISSING` is set to 1."""
    counts = (
        np.array(
            [np.bincount(column, pair_counts, MISSING + 1) for column in outcomes.T]
        )
        + 0.5
    )
    probabilities = counts / counts[:, :MISSING].sum(axis=1, keepdims=True)
    probabilities[:, MISSING] = 1
    return probabilities
