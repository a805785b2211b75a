"""Writing tables and whole datasets.

A dataset is a folder holding one Parquet table per name plus a small
``_manifest`` table, written last, that lists the tables.  Nine Parquet
writes are not one transaction, so a dataset counts as complete only once
its manifest exists: a load that fails half way leaves a folder without a
manifest, which readers ignore.  Every load writes into a new folder, so an
existing dataset is never overwritten while someone may be reading it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern.session import path_exists
from lectern.sources.tables import table_path

MANIFEST = "_manifest"


def write_table(df: DataFrame, folder: str, table: str) -> str:
    """Write one table into ``folder`` (which must not already hold it)."""
    path = table_path(folder, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_counted(df: DataFrame, folder: str, table: str) -> int:
    """Write one table and return its row count, measured during the write itself."""
    seen = Observation(f"rows_{table}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("n")), folder, table)
    return int(seen.get["n"])


def write_dataset(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Write every table into a new dataset folder, then its manifest; return row counts."""
    counts = {name: write_counted(df, folder, name) for name, df in tables.items()}
    write_manifest(spark, counts, folder)
    return counts


def write_manifest(spark: SparkSession, counts: Mapping[str, int], folder: str) -> None:
    """Mark a dataset folder as complete, with the row count of each table."""
    manifest = spark.createDataFrame(list(counts.items()), "tabela string, linhas bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(table_path(folder, MANIFEST))


def dataset_is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the folder's manifest was written (the load finished)."""
    return path_exists(spark, f"{table_path(folder, MANIFEST)}/_SUCCESS")
