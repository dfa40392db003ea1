"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 3
SLOTS = 1024  # parts in which a source's documents are put in their drawing order
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text column; NULL has none."""
    words = F.size(F.split(text, WORD_BREAKS))
    outer = F.left(text, F.lit(1)).rlike(WORD_BREAKS).cast("int") + F.right(text, F.lit(1)).rlike(WORD_BREAKS).cast("int")
    return F.when(F.length(text) > 0, words - outer).otherwise(0).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the distinct sources by code point, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to sources (source, source_size, weight).

    The sources share the sum of all sizes by weight. A target above ``max_epochs`` times its
    source's size is clamped there and the excess reshared by weight, until none is above.
    Taking the sources by size per weight, that clamps the first ones as long as their cap is
    below their share of what the earlier ones left.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = F.sum("source_size").over(Window.partitionBy())
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = sources.withColumn("level", level).withColumn("clamped", cap < F.col("weight") * F.col("level"))
    # The first source that isn't clamped has the level of all that follow, and the highest.
    shared = F.max(F.when(~F.col("clamped"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("clamped"), cap).otherwise(F.least(cap, F.col("weight") * shared))
    return levels.withColumn("target", target).drop("level", "clamped")


def mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of ``docs``.

    ``size`` is the document's number of words and ``taken`` how many of them the mix takes,
    repeats counted: the whole number of epochs of its source, and once more for the documents
    that come first in a seeded order until the source's target is reached; the last of them is
    taken in part. ``weights`` (source, weight) default to 1, 2, 3 in turn; a source without a
    weight is not taken. NULL is a source of its own. Repeated rows count as often as they
    occur. No rows give no rows.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return _draw(sized, weights, max_epochs, seed).select("doc_id", "source", "size", "source_size", "target", "taken")


def _draw(sized: DataFrame, weights: DataFrame | None, max_epochs: float, seed: int) -> DataFrame:
    """Adds source_size, target and taken to each row of ``sized`` (doc_id, source, size and any others)."""
    kept = sized.columns
    sized = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slot", F.shiftrightunsigned("draw", 54).cast("int")
    )
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    weights = cyclic_weights(sizes) if weights is None else weights.select("source", "weight")
    given = weights.withColumnRenamed("source", "of")
    targets = fill(
        sizes.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_epochs
    ).select(F.col("source").alias("of"), "source_size", "target")
    earlier = Window.partitionBy("source").orderBy("slot")
    starts = slots.select(
        F.col("source").alias("from"),
        F.col("slot").alias("at"),
        (F.sum("slot_size").over(earlier) - F.col("slot_size")).alias("start"),
    )
    drawn = Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("within", F.sum("size").over(drawn) - F.col("size"))
        .join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("slot") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    )
    wanted = F.round(F.coalesce("target", F.lit(0.0))).cast("long")
    size = F.greatest("source_size", F.lit(1))
    epochs = F.floor(wanted / size)
    extra = wanted - epochs * size - F.col("start") - F.col("within")
    return placed.select(
        *kept,
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (epochs * F.col("size") + F.least("size", F.greatest(extra, F.lit(0)))).alias("taken"),
    )


def apply_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as often as the mix takes each: whole copies, and the first words of a part.

    A document that is taken 2.4 times becomes two whole rows and one with 40 % of its words.
    Documents without words are no part of the mix and stay as they are, once.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("doc"))
    drawn = _draw(sized, None, MAX_EPOCHS, seed).where("size = 0 OR taken > 0")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size")))
    rest = F.col("taken") - F.col("copy") * F.col("size")
    words = F.split("doc.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, 1, F.greatest(rest, F.lit(1)).cast("int")), "")
    repeated = drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1)))
    text = F.when((F.col("size") > 0) & (rest < F.col("size")), part).otherwise(F.col("doc.text"))
    return repeated.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))
