"""Token pieces and their places, checked by putting everything together again."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.llm.edits import TokenTree, count_edited
from railpulse.llm.packing import pack, place
from railpulse.llm.tokens import encoder, vocabulary_path
from tests.llm.conftest import texts_of


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("name", ["documents", "odd_docs"])
def test_pieces_hold_all_ids_and_sequences_have_no_gaps(spark, request, tokenizer, name):
    docs = request.getfixturevalue(name)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(spark, docs).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in texts_of(docs).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        rows = sorted(pieces.pop(doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in rows] == list(range(len(rows)))
        assert sum(r["length"] for r in rows) == len(ids)
        assert all(r["length"] == 1024 for r in rows[1:])
        for r in rows:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


@pytest.mark.parametrize(
    "text",
    ["<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>two  <|endoftext|>\n<|endoftext|> <|endoftext", "a  <|endoftext|>  b c"],
)
def test_added_tokens_in_a_text_are_one_id(tokenizer, text):
    ids = np.frombuffer(encoder(vocabulary_path()).ids(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids and 50256 in ids


def best_fit_decreasing(lengths, capacity):
    """The number of sequences when each piece, longest first, goes to the smallest gap that holds it."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        insort(gaps, gap - length)
    return len(gaps)


RANDOM = np.random.default_rng(5)


@pytest.mark.parametrize(
    "lengths, capacity, spare",
    [
        ([6, 6, 4, 4, 4, 3, 1], 10, 0),
        ([10, 10], 10, 0),
        ([1] * 25, 10, 0),
        ([], 10, 0),
        ([330] * 700 + RANDOM.integers(1, 1025, 1300).tolist(), 1024, 0.01),
        (RANDOM.geometric(0.01, 3000).clip(1, 1024).tolist(), 1024, 0.01),
    ],
)
def test_places_need_hardly_more_sequences_than_one_by_one(spark, lengths, capacity, spare):
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row long, length long")
    rows = place(spark, pieces, capacity).collect()
    assert sorted(r["row"] for r in rows) == list(range(len(lengths)))
    filled = Counter()
    for r in rows:
        filled[r["sequence_id"]] += lengths[r["row"]]
    assert max(filled.values(), default=0) <= capacity
    assert len(filled) <= best_fit_decreasing(lengths, capacity) * (1 + spare)


def test_a_tree_follows_random_edits(tokenizer):
    rng = np.random.default_rng(3)
    text = "It's  a word,\n\nand 12 more's words. " * 120
    tree = TokenTree(text, vocabulary_path())
    for _ in range(300):
        start, removed = int(rng.integers(0, len(text) + 1)), int(rng.integers(0, 30))
        inserted = str(rng.choice(["", " ", "x", "'s", "  two ", "\n", " new words here", "é", "<|endoftext|>", "<|endof", "text|>"]))
        tree.replace(start, removed, inserted)
        text = text[:start] + inserted + text[start + removed :]
        assert tree.text == text
        assert tree.sums[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_edit_columns_may_be_null(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "some text", [(0, 5, None), None]), (3, "ab", [(90, 9, " c")])],
        "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>",
    )
    rows = {r["doc_id"]: (r["n_tokens"] > 0, r["n_chars"]) for r in count_edited(docs).collect()}
    assert rows == {1: (False, 0), 2: (True, 4), 3: (True, 4)}


@pytest.mark.parametrize("text", ["", "ab", "a few words", "word " * 300])
def test_a_text_may_become_empty_and_grow_again(tokenizer, text):
    tree = TokenTree(text, vocabulary_path())
    for start, removed, inserted in [(0, len(text), ""), (0, 3, ""), (0, 0, "new words"), (0, 99, ""), (5, 1, " again")]:
        tree.replace(start, removed, inserted)
        assert tree.sums[1] == len(tokenizer.encode(tree.text, add_special_tokens=False).ids)
    assert tree.text == " again"


def test_a_stored_tree_is_edited_without_encoding_the_text(spark, tokenizer):
    # Made up for the test: a long text, an empty one, a repeated row and a column with a clashing name.
    rows = [(1, "some words of a long text " * 2000, 7), (2, None, 7), (3, "ab", 7), (3, "ab", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")

    def edit(start, inserted):
        return F.expr(f"array(named_struct('start', {start}, 'removed', 2, 'inserted', '{inserted}'))")

    first = count_edited(docs.withColumn("edits", edit(0, "")))
    again = count_edited(first.withColumn("edits", edit(30_000, " inserted")))
    found = sorted((r["doc_id"], r["text"], r["n_tokens"], r["edited_tokens"], r["encoded_chars"]) for r in again.collect())
    assert [r[0] for r in found] == [1, 2, 3, 3]
    for _, text, _, edited_tokens, encoded in found:
        assert edited_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoded < 1000
    assert count_edited(docs.limit(0).withColumn("edits", edit(0, ""))).count() == 0
