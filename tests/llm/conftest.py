"""Tables of documents for the tests of this folder."""

from __future__ import annotations

import pytest

from tests.llm.brute import TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, odd texts and columns whose names clash with internal ones."""
    rows = [(i * 3, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, id int")


@pytest.fixture(scope="session")
def documents(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


def texts_of(frame) -> dict:
    return {r["doc_id"]: r["text"] for r in frame.select("doc_id", "text").collect()}
