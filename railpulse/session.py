"""Spark session settings and shared scratch locations.

Jobs that write intermediate tables or keep streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local disk,
so a lost executor or a restarted application can still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library's plans are written for. Adaptive execution re-plans joins at run time
# from measured sizes (broadcasting only sides that turn out small), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.mergeSchema": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "railpulse",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Without one, the session's warehouse folder is used, which a cluster also shares.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_railpulse_scratch"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/railpulse/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a small table once and returns a DataFrame reading it back.

    Joined with a large table, its size is then known before anything is shuffled: a small one is
    broadcast and the large table stays in place.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df, spark: SparkSession, name: str):
    """Materialises ``df`` durably and returns a DataFrame reading it back.

    Uses the reliable ``checkpoint()`` when a checkpoint folder is set, else writes a Parquet
    table under the scratch root; either survives the loss of an executor.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
