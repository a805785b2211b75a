"""Tables kept in several folders, named by a manifest.

A change writes new folders and then a new manifest, which may go on naming old folders: they
are neither rewritten nor touched.  Readers take the newest manifest that was written whole, so
they see the table before a change or after it, never a mix.  One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lectern.model import schema_of
from lectern.session import path_exists

VERSIONS = "_versoes"


def _version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/{VERSIONS}/{number:08d}"


def version(spark: SparkSession, folder: str) -> int:
    """The number of the newest complete version; 0 when there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{VERSIONS}")
    if not path_exists(spark, path.toString()):
        return 0
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = sorted((int(s.getPath().getName()) for s in files.listStatus(path)), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{_version_path(folder, n)}/_SUCCESS")), 0)


def parts(spark: SparkSession, folder: str, number: int | None = None) -> list[str]:
    """The folders that make up the table (in its newest version, or an earlier one)."""
    number = version(spark, folder) if number is None else number
    return sorted(r.caminho for r in spark.read.parquet(_version_path(folder, number)).collect()) if number else []


def commit(spark: SparkSession, folder: str, paths: Iterable[str]) -> int:
    """Make ``paths`` the table's folders, as a new version; returns its number."""
    number = version(spark, folder) + 1
    rows = spark.createDataFrame([(p,) for p in sorted(paths)], "caminho string")
    rows.coalesce(1).write.mode("errorifexists").parquet(_version_path(folder, number))
    return number


def read_parts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The newest version of a platform table, with its declared schema."""
    schema, paths = schema_of(table), parts(spark, folder)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
