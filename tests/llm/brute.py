"""Plain versions of the corpus jobs to compare with; they hold everything in memory."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Made up for the tests: texts with odd white space, repeated and nearly equal passages.
PASSAGE = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None,
    "",
    "   \t\n ",
    "one",
    "One",
    "a b  c\td",
    PASSAGE,
    PASSAGE,
    PASSAGE.upper() + " tail",
    "start " + PASSAGE + " end of it",
    "x " * 200,
    " " + " ".join(f"w{i}" for i in range(10, 50)) + "\n" + PASSAGE[:150],
    "é ü ß " * 30,
    "long " + " ".join(f"v{i % 977}" for i in range(20_000)),
    "k" * 100_000,
]


def kept_words(texts: dict[int, str | None], window: int = 35) -> dict[int, tuple[int, list[str]]]:
    """Number of words and the words left after removing repeated windows."""
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        result[d] = len(w), [x for i, x in enumerate(w) if i not in gone]
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest document reachable over links of 75 % similarity."""
    sets = {d: shingles(t) for d, t in texts.items()}
    holders = defaultdict(list)
    parent = {d: d for d in texts}

    def root(d: int) -> int:
        while parent[d] != d:
            d = parent[d]
        return d

    for d, own in sets.items():
        common = Counter(e for s in own for e in holders[s])
        for e, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[e]) - n):
                a, b = sorted((root(d), root(e)))
                parent[b] = a
        for s in own:
            holders[s].append(d)
    return {d: root(d) for d in texts}
