"""Tests that source mixing meets its token targets exactly, using equal-sized, evenly interleaved blocks."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from cupel.llm.jobs import plan_corpus_mix, source_mix
from cupel.llm.mixing import golden_ratio_stride, apply_mix, plan_mix
from cupel.session import override_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import LARGE_TABLE_CONF, row_multiset, create_df


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * tokens_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows, documents):
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in documents:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    assert row_multiset((row.doc_id, row.size) for row in rows) == row_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in documents
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.501)


def test_job_meets_per_source_targets(spark, small_data):
    documents = read_table_rows(small_data, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, small_data).collect(), documents)


def test_edge_case_mix_is_independent_of_partitioning(spark, odd_documents):
    mix = plan_corpus_mix(odd_documents)
    planned_rows = mix.documents.collect()
    mixed_rows = apply_mix(odd_documents, mix).collect()
    assert_meets_targets(planned_rows, EDGE_CASE_DOCUMENTS)
    assert sum(len(split_words(row.text)) for row in mixed_rows) == sum(
        row.taken for row in planned_rows
    )
    assert all(
        any((text or "").startswith(row.text) for _, text, _ in EDGE_CASE_DOCUMENTS)
        for row in mixed_rows
    )
    assert colliding_columns_preserved(mixed_rows)
    with override_settings(
        spark,
        {**LARGE_TABLE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert row_multiset(
            plan_corpus_mix(odd_documents.repartition(3)).documents
        ) == row_multiset(planned_rows)


def test_every_schedule_prefix_matches_target_proportions(spark):
    documents_df = create_df(
        spark,
        [(n, generate_text(n, 1 + n % 70), "abcd"[n % 4]) for n in range(800)],
        DOCUMENT_SCHEMA,
    )
    weight = expr(
        "CASE source WHEN 'a' THEN 0.6 WHEN 'b' THEN 0.3 WHEN 'c' THEN 0.1 END"
    )
    segments = (
        plan_mix(documents_df, weight, total_share=0.5, block_tokens=16)
        .schedule.orderBy("slot", "offset")
        .collect()
    )

    slot_sizes = defaultdict(int)
    source_by_slot = {}
    token_counts = Counter()
    for segment in segments:
        assert (
            segment.offset == slot_sizes[segment.slot]
            and source_by_slot.setdefault(segment.slot, segment.source)
            == segment.source
        )
        slot_sizes[segment.slot] += segment.n_tokens
        token_counts.update(
            (segment.doc_id, segment.epoch, segment.first_token + i)
            for i in range(segment.n_tokens)
        )
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 16 for size in slot_sizes.values()) <= 3
    assert set(token_counts.values()) == {1}

    slots_per_source = Counter()
    for num_slots, source in enumerate(source_by_slot.values(), start=1):
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - num_slots * share) < 4
            for name, share in zip("abcd", (0.6, 0.3, 0.1, 0), strict=True)
        )


def test_stride_is_coprime_to_slot_count_and_approximates_golden_ratio():
    assert all(
        math.gcd(golden_ratio_stride(num_slots), num_slots) == 1
        for num_slots in range(3000)
    )
    assert golden_ratio_stride(10**13) / 10**13 == pytest.approx(
        (math.sqrt(5) - 1) / 2, abs=1e-10
    )
