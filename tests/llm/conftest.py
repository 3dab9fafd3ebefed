"""Shared fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_colliding_columns,
)
from tests.support import create_df


@pytest.fixture
def odd_documents(spark):
    return with_colliding_columns(
        create_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture
def no_documents(spark):
    return create_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
