"""The filter audit against filters applied one after the other to all documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from railpulse.llm import filters
from railpulse.llm.queries import filter_audit
from tests.llm.brute import TEXTS, WORD


def plain(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, labels.get(doc_id, (None, None))))
    rows, removed_in_all = {}, Counter()
    for part, documents in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_in_all[part, f] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(f in d[0] for d in documents) - len(gone), sum(d[0] == {f} for d in documents),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                ]
    return {(p, o, s): (*row, removed_in_all[p, o[s - 1]]) for (p, o, s), row in rows.items()}


def found(frame) -> dict[tuple, tuple]:
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len({r[:3] for r in rows})
    return {r[:3]: r[3:] for r in rows}


def test_same_counts_as_one_filter_after_the_other(spark):
    # Made up for the test: odd texts, each twice in places, in two languages and none.
    docs = [(i, t, [None, "en", "fr"][i % 3]) for i, t in enumerate(TEXTS + TEXTS[::-1] + ["A B # c " * 40, "A B # c " * 40])]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(docs), 2)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(6)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert found(filters.audit_filters(spark, df, known)) == plain(docs, {i: (q, t) for i, q, t in labels})


def test_a_full_bloom_filter_loses_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(filters, "COUNTERS", 0)  # one bitmap for all documents
    monkeypatch.setattr(filters, "_counters", lambda: [filters.F.lit(5).cast("long")] * 3)
    docs = [(i, f"text {i % 40}", "en") for i in range(100)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    fails = filters.flag_documents(spark, df).collect()
    assert {r.doc_id for r in fails if "E" in r.fails} == set(range(40, 100))


def test_odd_rows(spark):
    # Made up for the test: missing ids, a repeated row, one id with two texts and labels that disagree.
    docs = [(None, "a", "en", 1), (None, "a", "en", 1), (1, "a", "en", 2), (1, "a", "en", 2), (1, "b", "en", 3), (2, "b", "en", 4)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, fails int")
    fails = sorted((r.doc_id or 0, r.fails) for r in filters.flag_documents(spark, df).collect())
    assert fails == [(0, "A"), (0, "A"), (1, "A"), (1, "A"), (1, "A"), (2, "AE")]
    labels = spark.createDataFrame([(2, None, 0), (2, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = found(filters.audit_filters(spark, df, labels))
    assert got["en", "EABCD", 1] == (5, 1, 0, 0, 1, 0, 60)
    assert filters.audit_filters(spark, df.limit(0), labels).count() == 0


def test_stored_documents(spark, sf_medium):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    assert found(filter_audit(spark, sf_medium)) == plain(docs, labels)
