"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import pytest

from railpulse.llm import near_duplicates as near_duplicates_module
from railpulse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from railpulse.llm.repeats import remove_repeats
from tests.llm.brute import components, kept_words, shingles
from tests.llm.conftest import texts_of


@pytest.mark.parametrize("name", ["documents", "odd_docs"])
def test_repeated_passages_match_brute_force(spark, request, name):
    docs = request.getfixturevalue(name)
    expected = kept_words(texts_of(docs))
    found = {r["doc_id"]: r for r in remove_repeats(spark, docs).collect()}
    assert found.keys() == expected.keys()
    for doc_id, (n_words, kept) in expected.items():
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"]) == (n_words, n_words - len(kept)), doc_id
        assert row["kept"] == " ".join(kept), doc_id


@pytest.mark.parametrize("name", ["documents", "odd_docs"])
def test_groups_match_brute_force(spark, request, name):
    docs = request.getfixturevalue(name)
    texts = texts_of(docs)
    expected = components(texts)
    rows = near_duplicates(spark, docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]])) for r in rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_a_large_group_of_varied_copies(spark):
    """Copies with a tenth of their words changed: many links, some of them close to the limit."""
    chance = random.Random(5)
    base = [f"b{i}" for i in range(150)]
    texts = {i: " ".join(w if chance.random() > 0.03 else f"n{chance.random()}" for w in base) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates(spark, docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(texts)


@pytest.mark.parametrize("changed", [0.03, 0.04])
def test_large_bands_are_compared_in_blocks(spark, monkeypatch, changed):
    """Texts that are about 65 to 80 % alike: most pairs come close to the limit and few reach it."""
    monkeypatch.setattr(near_duplicates_module, "PAIRED", 4)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 40)
    chance = random.Random(7)
    base = [f"b{i}" for i in range(150)]
    texts = {i: " ".join(w if chance.random() > changed else f"n{chance.random()}" for w in base) for i in range(250)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates(spark, docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups == components(texts)
    assert 1 < len(set(groups.values())) < 250


def test_dropping_keeps_columns_and_one_of_each_group(spark, odd_docs):
    kept = drop_near_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    groups = components(texts_of(odd_docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_dropping_leaves_one_of_repeated_and_unnamed_rows(spark):
    """A document loaded twice, copies without an id, and two texts under one id."""
    long, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(None, long), (7, long), (7, long), (9, long), (None, other), (None, other), (5, third), (5, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, drop_near_duplicates(spark, docs).collect()), key=str)
    assert kept == sorted([(7, long), (None, other), (5, third), (5, "quite another text")], key=str)


def test_no_documents(spark, odd_docs):
    none = odd_docs.where("false")
    assert near_duplicates(spark, none).count() == 0
    assert remove_repeats(spark, none).count() == 0
