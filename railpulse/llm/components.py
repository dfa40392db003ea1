"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.session import cut_lineage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (left, right): the smallest node reachable.

    Each round every node takes the smallest label among its neighbours and then the label of
    that label, which halves chains, until no label changes. Rounds are written to the shared
    checkpoint folder. Links with a NULL end are ignored; no links give no rows.
    """
    links = links.where("left IS NOT NULL AND right IS NOT NULL AND left <> right")
    both = cut_lineage(
        links.select("left", "right").union(links.select("right", "left")).distinct(), spark, "links"
    )
    labels = cut_lineage(
        both.groupBy(F.col("left").alias("node")).agg(
            F.least(F.col("node"), F.min("right")).alias("component")
        ),
        spark,
        "labels",
    )
    while True:
        near = (
            both.join(labels, both.right == labels.node)
            .groupBy(F.col("left").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        step = cut_lineage(
            lower.join(above, "label").select("node", "old", F.least("label", "next").alias("component")),
            spark,
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
