"""Raw feed responses: stamping, validation and normalisation into snapshot records.

A raw response is a JSON object from train number to that train's record. The collector
stamps each response with the poll label in its file name, rejects unusable bodies as a
whole (never part of one), and turns each accepted object into one record per train with
the key as ``train_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railpulse.functions.time import MAIN_FEED, parse_poll_label, poll_label_from_file_name
from railpulse.schemas import FEED_PAYLOAD, TRAIN_FIELDS

WHOLE_PAYLOADS = "array<map<string, map<string, variant>>>"


def stamp(payloads: DataFrame, feed: str = MAIN_FEED) -> DataFrame:
    """Adds the poll label ``collected_at`` from the file name and its poll time."""
    label = poll_label_from_file_name("file_name", feed)
    exact = F.when(label.rlike(r"^\d{4}-\d{2}-\d{2}_\d{2}_\d{2}$"), parse_poll_label(label))
    return payloads.withColumn("collected_at", label).withColumn("collected_at_t", exact)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``records`` (the parsed object, NULL when rejected) and the rejection ``reason``.

    Accepted: after trimming white space, one complete JSON object whose values are all
    objects. ``empty`` for a blank body, ``not_json`` for anything else that fails (HTML error
    pages, cut-off JSON, non-object values).
    """
    body = F.trim(F.col("payload"), F.lit(" \t\r\n"))
    # As the only element of a list, an object cannot have anything after it.
    listed = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")), ArrayType(FEED_PAYLOAD), {"allowSingleQuotes": "false"}
    )
    parsed = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    shaped = body.startswith("{") & body.endswith("}")
    complete = F.when(
        shaped & parsed.isNotNull(),
        F.when(F.forall(F.map_values(parsed), lambda v: v.isNotNull()), parsed),
    )
    return (
        payloads.withColumn("records", complete)
        .withColumn(
            "reason",
            F.when(F.coalesce(body, F.lit("")) == "", F.lit("empty")).when(
                F.col("records").isNull(), F.lit("not_json")
            ),
        )
        .withColumn("records", F.when(F.col("reason").isNull(), F.col("records")))
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that are not a usable JSON object, with the reason and the body's length."""
    return (
        parse_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("file_name", "fetched_at", "reason", F.char_length("payload").alias("n_chars"))
    )


def normalize(payloads: DataFrame) -> DataFrame:
    """One record per train key of each accepted response, the key as ``train_id``.

    Absent fields are NULL and unknown ones ignored; a ``train_id`` field inside a record is
    ignored too, since the key wins. Keeps the full stop list in ``times``.
    """
    accepted = parse_payloads(payloads).where(F.col("reason").isNull())
    exploded = accepted.select(
        "file_name", F.explode("records").alias("train_id", "r")
    )
    return exploded.select(
        "file_name",
        "train_id",
        *[F.col(f"r.{f.name}").alias(f.name) for f in TRAIN_FIELDS],
    )


def normalized_summary(payloads: DataFrame) -> DataFrame:
    """The normalised records' scalar fields and stop count (NULL when ``times`` is absent)."""
    recs = normalize(payloads)
    return recs.select(
        "file_name",
        "train_id",
        "instance",
        "from",
        "to",
        "arrived",
        "departed",
        "lat",
        "lng",
        "speed",
        "direction",
        F.when(F.col("times").isNotNull(), F.size("times")).cast("int").alias("n_stops"),
    )


def whole_records(payload: str) -> F.Column:
    """A response as (train number, record) with every field of the feed, whatever its name and type."""
    listed = F.from_json(F.concat(F.lit("["), F.trim(F.col(payload), F.lit(" \t\r\n")), F.lit("]")), WHOLE_PAYLOADS)
    return F.map_entries(F.get(listed, F.lit(0)))


def reshape(payloads: DataFrame, feed: str = MAIN_FEED) -> DataFrame:
    """Each response reshaped into the text of a snapshot file, with its status.

    An accepted response becomes a JSON array of its records. They keep every field as the feed sent
    it; only ``train_id`` (the key) and ``collected_at`` (the poll label) are set, in place of inner
    fields of these names. ``n_records`` counts the train keys. A rejected response keeps its reason
    and a NULL ``content``.
    """
    stamped = stamp(parse_payloads(payloads), feed)

    def stamped_record(entry: F.Column) -> F.Column:
        label = F.col("collected_at")
        own = F.map_from_arrays(
            F.array(F.lit("train_id"), F.lit("collected_at")), F.array(entry["key"].cast("variant"), label.cast("variant"))
        )
        return F.map_concat(own, F.map_filter(entry["value"], lambda name, _: ~name.isin("train_id", "collected_at")))

    return stamped.select(
        "file_name",
        "collected_at",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), F.size(F.map_keys("records"))).cast("int").alias("n_records"),
        "reason",
        F.when(F.col("reason").isNull(), F.to_json(F.transform(whole_records("payload"), stamped_record))).alias("content"),
    )
