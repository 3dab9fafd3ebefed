"""Tests that the text operators' ranges, tiles and running totals stay correct when lost shuffle output is recomputed."""

import pytest

from cupel.llm import jobs
from cupel.session import override_settings
from tests.support import MANY_TASKS_CONF, row_multiset


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.source_mix, jobs.document_shards]
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_data, request, job):
    baseline = row_multiset(job(spark, small_data))
    lost_shuffles = request.getfixturevalue("lost_shuffles")
    with override_settings(
        spark, {**MANY_TASKS_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        assert row_multiset(job(spark, small_data)) == baseline
    assert lost_shuffles
