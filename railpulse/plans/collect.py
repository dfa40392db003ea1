"""Collect job: raw feed responses → stamped snapshot files in the landing folder.

Each accepted response becomes one JSON array file under its own name in the landing
folder's waiting area; rejected responses are quarantined whole, with their file name and
reason. Both outputs are written by Spark tasks, so responses are never gathered on one
machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import MAIN_FEED
from railpulse.sources.files import write_named_files
from railpulse.sources.fs import qualified
from railpulse.sources.lake import WAITING_PREFIX
from railpulse.sources.payloads import reshape


def collect_payloads(
    payloads: DataFrame, landing_root: str, quarantine_path: str, feed: str = MAIN_FEED
) -> DataFrame:
    """Lands accepted responses of a feed as snapshot files, whole, and quarantines the rest.

    Returns one row per response: ``file_name``, ``collected_at``, ``status`` and
    ``n_records``, read back from what was written.
    """
    landing_root = qualified(payloads.sparkSession, landing_root)
    shaped = reshape(payloads, feed)
    accepted = shaped.where(F.col("status") == "ok").select("file_name", "content")
    write_named_files(
        accepted, f"{landing_root.rstrip('/')}/{WAITING_PREFIX.rstrip('/')}", "file_name", "content"
    ).write.format("noop").mode("overwrite").save()
    rejected = shaped.where(F.col("status") == "rejected").select("file_name", "reason")
    payloads.join(rejected, "file_name").write.mode("overwrite").parquet(quarantine_path)
    return shaped.select("file_name", "collected_at", "status", "n_records")
