"""Tests that each corpus pipeline stage handles the cases seeded for it. All texts, including the insult, are synthetic."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
import tokenizers

import corpus_pipeline
from cupel.llm.jobs import read_table, resolve_tokenizer_file
from cupel.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import row_multiset, create_df

SHARED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 200)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 50)}. You utter blockhead!"
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101].replace(" ", "  ").replace("ka", "Ka"),
}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 150)}{doc_id}{SHARED_PASSAGE}"
    for doc_id in range(400, 403)
}


def write_corpus(spark, data_dir, documents, labels):
    documents_df = create_df(spark, documents, DOCUMENT_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    with_colliding_columns(documents_df).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, tokenizer_dir):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    seeded_docs = [
        (doc_id, text, f"source{doc_id % 3}")
        for doc_id, text in (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
        ).items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(120, 225)]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        seeded_docs + EDGE_CASE_DOCUMENTS,
        labels,
    )
    documents_df = read_table(spark, data_dir, "documents")
    rows_by_stage = {"input": documents_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        rows_by_stage[name] = documents_df.collect()
    return rows_by_stage


def ids(rows):
    return row_multiset(zip(row.doc_id for row in rows))


def test_toxicity_filter_drops_only_toxic_documents(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == row_multiset(
        zip(TOXIC_DOCS)
    )


def test_near_dedup_drops_only_duplicates(results):
    dropped_ids = ids(results["toxicity"]) - ids(results["simhash_near_dedup"])
    assert dropped_ids == row_multiset(zip([*DUPLICATE_DOCS, 2, 5, 6, 7, None, None]))


def test_passage_dedup_keeps_only_first_occurrence(results):
    assert ids(results["suffix_array_dedup"]) == ids(results["simhash_near_dedup"])
    texts = {row.doc_id: row.text for row in results["suffix_array_dedup"]}
    assert all(texts[doc_id] == text for doc_id, text in CLEAN_DOCS.items())
    assert texts[400] == SHARED_PASSAGE_DOCS[400]
    assert all(
        texts[doc_id] == SHARED_PASSAGE_DOCS[doc_id].removesuffix(SHARED_PASSAGE)
        for doc_id in (401, 402)
    )


def test_mixing_increases_word_count_by_50_percent(results):
    stages = ("suffix_array_dedup", "source_mixing")
    before, after = (
        sum(len(split_words(row.text)) for row in results[name]) for name in stages
    )
    assert after == pytest.approx(1.5 * before, abs=4)


def test_every_mixed_document_is_encoded(results):
    reference = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_file()))
    expected = row_multiset(
        (row.doc_id, reference.encode(row.text).ids) for row in results["source_mixing"]
    )
    assert (
        row_multiset((row.doc_id, row.ids) for row in results["bpe_encoding"])
        == expected
    )


def test_intermediate_stages_preserve_columns_and_update_n_chars(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = results[name]
        assert list(rows[0].asDict()) == list(results["input"][0].asDict())
        assert colliding_columns_preserved(rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_run_chains_stages_and_deletes_intermediate_outputs(
    spark, tmp_path, monkeypatch
):
    files_read = []

    def drop_first(spark, docs, data_dir):
        files_read.append([Path(urlparse(file).path) for file in docs.inputFiles()])
        return docs.filter(f"doc_id <> {len(files_read)}")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 3)
    documents = [(doc_id, generate_text(doc_id, 5), "source") for doc_id in range(1, 6)]
    assert ids(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents, [])
        ).collect()
    ) == row_multiset(zip([4, 5]))
    assert [{file.exists() for file in files} for files in files_read] == [
        {True},
        {False},
        {False},
    ]


def test_run_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_near_dedup_does_not_broadcast_its_index(spark, tmp_path, written_plans):
    texts = {100: CLEAN_DOCS[100], 102: CLEAN_DOCS[102], 300: DUPLICATE_DOCS[300]}
    documents_df = create_df(
        spark,
        [(doc_id, text, "source") for doc_id, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    assert row_multiset(
        corpus_pipeline.deduplicate_documents(
            spark, documents_df, str(tmp_path)
        ).select("doc_id")
    ) == row_multiset([(100,), (102,)])
    assert re.findall(r"(\w+Join) \[variant", "".join(written_plans)) == [
        "SortMergeJoin"
    ]
