"""Byte-level BPE token ids of texts, with a cache of words.

A text is cut before every single space between two non-space characters. The split pattern
of the vocabulary always begins a new piece there, so the parts can be encoded on their own
and frequent ones are encoded once.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 200_000
_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path() -> str:
    """The rank file of the public 50k vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Words(dict):
    """Ids (as bytes of little-endian 32-bit numbers) of a space and the word after it."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with one vocabulary.

    The tokens added to it, such as ``<|endoftext|>``, are one id each wherever a text has them. They are
    read from the ``.json`` file beside the rank file.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.coding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.added = list(added)
        self.words = _Words(self.encode)

    def encode(self, text: str) -> list[int]:
        """The text's token ids; only a text with an added token takes the slower call for them."""
        for token in self.added:
            if token in text:
                return self.coding.encode(text, allowed_special="all")
        return self.coding.encode_ordinary(text)

    @staticmethod
    def parts(text: str) -> list[str]:
        """The text without the single spaces before which it may be cut."""
        return _CUT.split(text) if _SPACES.search(text) else text.split(" ")

    def ids(self, text: str) -> bytes:
        """The text's token ids as bytes of little-endian unsigned 32-bit numbers."""
        first, *rest = self.parts(text)
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.words.__getitem__, rest))

    def count(self, text: str) -> int:
        """Number of tokens of the text."""
        return len(self.ids(text)) // 4


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return Encoder(path)
