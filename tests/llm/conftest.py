"""Corpus fixtures for the LLM operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    with_clashing_columns,
    write_corpus,
)
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_documents(corpus) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(corpus, "documents")}


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(frame(spark, EDGE_CASE_DOCUMENTS))
