"""Tests for the noisy-OR toxicity model on unseen documents. The insults and surrounding text are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, udf

from cupel.llm.jobs import toxicity_scores
from cupel.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    generate_text,
    read_table_rows,
)
from tests.support import row_multiset, create_df

INSULTS = ["You utter blockhead!", "What a nincompoop.", "Ölgötze!"]
TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def make_document(doc_id):
    insult = f" {INSULTS[doc_id % 3]} " if doc_id % 4 == 0 else " "
    return (
        generate_text(doc_id, 5 + doc_id % 60)
        + "."
        + insult
        + generate_text(-doc_id - 1, 20)
    )


def documents(spark):
    return create_df(
        spark,
        [(doc_id, make_document(doc_id)) for doc_id in range(400)]
        + [(1, None), (None, "")],
        TEXTS,
    )


def train_model(spark, labels):
    return train_toxicity_model(documents(spark), create_df(spark, labels, LABELS))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(0, 0), (4, None), (None, 1), (9999, 1), (8, 1)]
    return train_model(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + edge_case_labels,
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    unseen_docs = [(doc_id, make_document(doc_id)) for doc_id in range(1000, 1100)] + [
        (0, f"{LONG_TEXT}😀. {INSULTS[0]}")
    ]
    for row in score_toxicity(create_df(spark, unseen_docs, TEXTS), model).collect():
        flagged_sentences = [
            row.text[sentence.start : sentence.end] for sentence in row.offending
        ]
        assert flagged_sentences == (
            [INSULTS[row.doc_id % 3]] if row.doc_id % 4 == 0 else []
        )
        assert row.toxic == (row.score >= 0.5) == bool(flagged_sentences)


def test_sentences_combine_by_noisy_or(spark, model):
    texts = ["", "Nincompoop.", "Nincompoop. Nincompoop."]
    leak_score, single_score, double_score = (
        row.score
        for row in score_toxicity(
            create_df(spark, enumerate(texts), TEXTS), model
        ).collect()
    )
    assert (1 - double_score) * (1 - leak_score) == pytest.approx(
        (1 - single_score) ** 2
    )


def test_preserves_non_toxic_edge_case_rows(odd_documents, no_documents, model):
    rows = drop_toxic(odd_documents.withColumn("score", lit("own")), model).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(EDGE_CASE_DOCUMENTS)
    assert colliding_columns_preserved(rows) and {row.score for row in rows} == {"own"}
    assert score_toxicity(no_documents, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_near_zero_without_positive_labels(spark, labels):
    scored_df = score_toxicity(
        create_df(spark, [(1, INSULTS[0]), (2, None)], TEXTS),
        train_model(spark, labels),
    )
    assert all(0 <= row.score < 0.01 for row in scored_df.collect())


def test_sample_respects_row_and_byte_limits(spark):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], LABELS
    )
    sample_pdf = sample_labelled_documents(
        documents(spark), labels_df, max_rows=60, max_bytes=20_000
    ).toPandas()
    assert len(sample_pdf) <= 60 and sum(map(len, sample_pdf.text)) <= 20_000
    assert sample_pdf.stands_for[
        sample_pdf.toxic
    ].sum() / sample_pdf.stands_for.sum() == pytest.approx(0.25, abs=0.02)


def test_orphan_labels_do_not_count_toward_sample_size(spark):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2, 4000)], LABELS
    )
    sample_df = sample_labelled_documents(
        documents(spark), labels_df, max_rows=60, max_bytes=1 << 20
    )
    assert dict(sample_df.groupBy("toxic").count().collect()) == {True: 30, False: 30}


def test_training_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return "What a nincompoop." if doc_id % 2 else "What a day."

    ids_df = spark.range(100).toDF("doc_id")
    train_toxicity_model(
        ids_df.withColumn("text", read_text("doc_id")),
        ids_df.withColumn("toxic", col("doc_id") % 2),
    )
    assert read_count.value == 100


def test_job_meets_precision_and_recall_on_held_out_labels(spark, data_folders):
    data_dir = str(data_folders / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).collect()
    confusion_matrix = row_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
