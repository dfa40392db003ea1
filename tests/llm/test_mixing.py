"""Targets against the plain clamping loop, and what the mix takes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from railpulse.llm.mixing import apply_mix, mix
from tests.llm.brute import WORD
from tests.llm.conftest import texts_of


def clamped(sizes: dict, most: float = 3) -> dict:
    """Shares by weight 1, 2, 3, ...; what is above the cap is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


@pytest.mark.parametrize("name", ["documents", "odd_docs"])
def test_targets_and_amounts(request, name):
    docs = request.getfixturevalue(name)
    rows = mix(docs).collect()
    texts = texts_of(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    expected = clamped(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert abs(taken[r["source"]] - r["target"]) <= 1
    assert len(rows) == len(texts)
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs).collect()))


def test_applied_mix_has_the_words_that_were_taken(odd_docs):
    expected = {r["doc_id"]: r["taken"] for r in mix(odd_docs).collect() if r["taken"]}
    found = defaultdict(int)
    mixed = apply_mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    for r in mixed.collect():
        found[r["doc_id"]] += len(WORD.findall(r["text"] or ""))
    assert {d: n for d, n in found.items() if n} == expected


def test_rows_that_share_an_id_or_have_none_are_taken_by_their_own_size(spark):
    rows = [(doc_id, f"s{i % 3}", f"w{i} " * (i + 1)) for i, doc_id in enumerate([None] * 12 + [4] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    expected, found = defaultdict(int), defaultdict(int)
    for r in mix(docs).collect():
        expected[r["source"]] += r["taken"]
    for r in apply_mix(docs).collect():
        found[r["source"]] += len(WORD.findall(r["text"]))
    assert found == expected


def test_no_documents(odd_docs):
    assert mix(odd_docs.where("false")).count() == 0
