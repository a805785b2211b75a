"""An append-only keyed result table for streaming sinks.

Each micro-batch appends its updated rows under ``<folder>/lote=<batch id>``;
nothing is ever rewritten or deleted.  The current table is the latest row
per key: by batch id for running aggregates (each update carries the full
new value of its key), or by an explicit version for upserts.  A batch that
is replayed after a failure appends identical rows again, which the merge
collapses, so the sink is idempotent and a restart neither loses nor
double-counts anything.  Appends cost O(batch), not O(table); a periodic
compaction can rewrite the merged state into a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import path_exists

BATCH = "lote"


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch's rows under its batch folder."""
    df.write.mode("append").parquet(f"{folder.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All appended rows with their batch id; empty before the first batch.

    Only a folder that does not exist counts as empty; any other failure to read
    it is an error.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    return spark.read.schema(f"{schema}, {BATCH} int").parquet(folder)


def latest_by_batch(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row per key, by batch id (partially aggregated per task)."""
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    top = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return top.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
