"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams of one to three letters in order of
frequency. A text gets the language to whose profile its own order is nearest, by the sum of
how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.text import blocks

PROFILE = 400
LEAST_FIT = 0.3  # score below which a text is in none of the languages; related ones and noise score 0.25 or less
JUDGED_CHARACTERS = 40
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams (21 bits a letter) with their counts; all else than letters is one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes[~_letters()[codes]] = 0
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    found, counts = np.unique(np.concatenate((codes[codes > 0], pairs, triples)), return_counts=True)
    return found, counts


def profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams over all rows of ``labelled`` (text, lang), in order.

    Rows without text or language are left out. The result has ``size`` numbers a language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            langs = np.array(block.column("lang").to_pylist(), object)
            texts = block.column("text").to_pylist()
            for lang in set(langs):
                each = [ngrams(texts[i]) for i in np.flatnonzero(langs == lang)]
                found, at = np.unique(np.concatenate([x for x, _ in each]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in each]), len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                    ["lang", "ngram", "n"],
                )

    counts = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
        .mapInArrow(counted, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    found: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append(row["ngram"])
    return {lang: np.array(grams, np.int64) for lang, grams in found.items()}


def _nearest(known: dict[str, np.ndarray], size: int) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and score."""
    names = sorted(known)
    sorted_profiles = [(np.sort(known[name]), np.argsort(known[name])) for name in names]

    def best(text: str | None) -> tuple[str, float]:
        found, counts = ngrams(text or "")
        if not len(found) or not names:
            return UNKNOWN, 0.0
        own = found[np.lexsort((found, -counts))[:size]]
        ranks = np.arange(len(own))
        distances = []
        for grams, places in sorted_profiles:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            distances.append(np.where(grams[at] == own, np.minimum(np.abs(places[at] - ranks), size), size).sum())
        nearest = int(np.argmin(distances))
        return names[nearest], 1 - distances[nearest] / (size * len(own))

    return best


def identify(docs: DataFrame, known: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    ``score`` is 1 when all n-grams are in place and 0 when none is in the profile. A text that
    is NULL or has no letter gets ``und`` and 0, as does every text if no language is known.
    Ties go to the first language by name.
    """
    best = _nearest(known, size)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            langs, scores = zip(*map(best, block.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents from which no profile is learned."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def keep_identified(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """``docs`` in one of the ``languages`` (default: any that is learned); columns unchanged.

    A text without a letter goes, and so does one of ``JUDGED_CHARACTERS`` or more that fits no profile,
    such as one in a language that was not learned or encoded data. If there are no labelled documents to
    learn from, every text with a letter stays.
    """
    known = profiles(docs.where(~held_out()))
    best = _nearest(known, PROFILE)

    def has_language(text: str | None) -> bool:
        if not known:
            return len(ngrams(text or "")[0]) > 0
        lang, score = best(text)
        fits = score >= LEAST_FIT or len(text or "") < JUDGED_CHARACTERS
        return lang != UNKNOWN and fits and (languages is None or lang in languages)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = list(map(has_language, block.column("text").to_pylist()))
            yield block.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
