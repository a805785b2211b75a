"""Ordered scans within groups that stay parallel when one group is huge.

A plain window ``partitionBy(group).orderBy(...)`` sends each group to one
task.  Here the rows are range-partitioned on (group, order) instead, so a
group with a large share of all rows is split over many partitions.  Each
partition slice of a group is scanned with a local window, and what one
slice needs from the neighbouring slices of the same group (the last value
before it, or the smallest value after it) comes from a summary table with
one row per (partition, group) slice.  A group spans at most as many slices
as there are partitions, so windows over that table are bounded by the
partition count, never by the data.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they are used twice, so the summary and the rows read the same
partitions.  Range partitioning sends equal keys to the same partition, so
rows that tie on (group, order) are never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import shared_root

PART = "_parte"


def _frozen(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    shared_root(df.sparkSession)
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn(PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )


def previous_in_group(
    df: DataFrame, group: str, order: Sequence[str], value: str, out: str, first_flag: str
) -> DataFrame:
    """Add ``out``, the ``value`` of the previous row in ``order`` within ``group``
    (NULL for a group's first row), and ``first_flag``, true on a group's first row.
    ``order`` must be unique within a group."""
    rows = _frozen(df, [group, *order])
    local = Window.partitionBy(PART, group).orderBy(*order)
    scanned = rows.withColumn("_lag", F.lag(value).over(local)).withColumn(
        "_inicio", F.row_number().over(local) == 1
    )
    tails = rows.groupBy(PART, group).agg(F.max_by(value, F.struct(*order)).alias("_ultimo"))
    carried = tails.select(
        PART,
        group,
        F.lag("_ultimo").over(Window.partitionBy(group).orderBy(PART)).alias("_anterior_fatia"),
        (F.row_number().over(Window.partitionBy(group).orderBy(PART)) == 1).alias("_fatia_inicial"),
    )
    heads = scanned.where("_inicio").join(carried, [PART, group]).select(
        *df.columns,
        F.col("_anterior_fatia").alias(out),
        F.col("_fatia_inicial").alias(first_flag),
    )
    rest = scanned.where(~F.col("_inicio")).select(*df.columns, F.col("_lag").alias(out), F.lit(False).alias(first_flag))
    return heads.unionByName(rest)


def min_after_in_group(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the smallest ``value`` among rows of the same ``group`` whose
    ``order`` is strictly greater (NULL when there is none).  ``order`` is a timestamp."""
    key = F.unix_micros(order)
    rows = _frozen(df, [group, order])
    # From the latest row on, so that the frame only grows and each row is added once.
    after = Window.partitionBy(PART, group).orderBy(key.desc()).rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_local", F.min(value).over(after))
    slices = rows.groupBy(PART, group).agg(F.min(value).alias("_fatia"))
    later = slices.select(
        PART,
        group,
        F.min("_fatia")
        .over(Window.partitionBy(group).orderBy(F.desc(PART)).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_seguintes"),
    )
    return scanned.join(later, [PART, group]).select(*df.columns, F.least("_local", "_seguintes").alias(out))
