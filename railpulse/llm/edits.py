"""Token counts that follow edits without encoding a whole document again.

A document is kept as a segment tree: leaves hold the length and the token count of about 64
words each, inner nodes the sums below them. Leaves begin where the vocabulary's split pattern
always begins a new piece. An edit re-encodes the leaves that it touches, with a neighbour if
the edit reaches the characters that make their border safe, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import blocks
from railpulse.llm.tokens import encoder, vocabulary_path

LEAF_WORDS = 64


class TokenTree:
    """Token counts of one text's segments; ``sums[1]`` is the whole text's."""

    def __init__(self, text: str, vocabulary: str, lengths: np.ndarray | None = None, sums: np.ndarray | None = None) -> None:
        """With the ``lengths`` and ``sums`` of an earlier tree of this text, nothing is encoded."""
        self.encoder = encoder(vocabulary)
        self.text = text
        self.encoded = 0
        if lengths is not None and sums is not None:
            self.width, self.lengths, self.sums = len(lengths), lengths.copy(), sums.copy()
            return
        parts = self.encoder.parts(text)
        leaves = [" ".join(parts[i : i + LEAF_WORDS]) for i in range(0, len(parts), LEAF_WORDS)]
        leaves = [leaves[0], *(" " + leaf for leaf in leaves[1:])]
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.lengths = np.zeros(self.width, np.int64)
        self.lengths[: len(leaves)] = list(map(len, leaves))
        self.sums = np.zeros(2 * self.width, np.int64)
        self.sums[self.width : self.width + len(leaves)] = list(map(self._count, leaves))
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return self.encoder.count(text)

    def replace(self, start: int, removed: int, inserted: str) -> None:
        """Puts ``inserted`` in place of ``removed`` characters from ``start`` on (both are clipped)."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        ends = np.cumsum(self.lengths)
        # In an empty text all leaves end at 0, and the last one takes what is inserted.
        last_leaf = min(int(np.searchsorted(ends, max(len(self.text) - 1, 0), "right")), self.width - 1)
        low = min(int(np.searchsorted(ends, max(start - 2, 0), "right")), last_leaf)
        high = min(int(np.searchsorted(ends, end, "right")), last_leaf)
        left, right = int(ends[low] - self.lengths[low]), int(ends[high])
        region = self.text[left:start] + inserted + self.text[end:right]
        self.text = self.text[:left] + region + self.text[right:]
        for leaf in range(low, high + 1):
            part = region if leaf == low else ""
            self.lengths[leaf] = len(part)
            count = self._count(part) if part else 0
            node = self.width + leaf
            change = count - self.sums[node]
            while node:
                self.sums[node] += change
                node //= 2


def count_edited(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of each document before and after its edits, and its tree for the next ones.

    ``docs`` has doc_id, text and edits, an array of (start, removed, inserted) structs that
    apply one after the other, in characters. Returns doc_id, the edited text, n_tokens, edited_tokens,
    n_chars and encoded_chars, the characters that were encoded for the edits, and the tree: ``lengths`` of
    its segments and ``sums`` of tokens. If ``docs`` has these two columns, as an earlier result has, a text
    with a tree is not encoded again as a whole; they must belong to the text. A NULL text is empty and NULL
    edits are none; places outside the text are moved to its ends, and a NULL insertion inserts nothing.
    Repeated rows repeat, other columns are ignored, and no rows give none.
    """
    path = vocabulary or vocabulary_path()
    kept = [name for name in ("lengths", "sums") if name in docs.columns]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            trees = [[tree.values.to_numpy() if tree.is_valid else None for tree in block.column(name)] for name in kept]
            for i, (text, edits) in enumerate(zip(block.column("text").to_pylist(), block.column("edits").to_pylist())):
                tree = TokenTree(text or "", path, *(column[i] for column in trees))
                before, first = int(tree.sums[1]), tree.encoded
                for edit in filter(None, edits or []):
                    tree.replace(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append(
                    (tree.text, before, int(tree.sums[1]), len(tree.text), tree.encoded - first, tree.lengths, tree.sums)
                )
            kinds = [pa.string(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            names = ["doc_id", "text", "n_tokens", "edited_tokens", "n_chars", "encoded_chars", "lengths", "sums"]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text"), "edits", *kept).mapInArrow(
        counted,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_tokens long, edited_tokens long, "
        "n_chars long, encoded_chars long, lengths array<long>, sums array<long>",
    )
