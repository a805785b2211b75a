"""The enrollment table published in parts, for lookups by year and status.

Parts are folders by calendar year of the enrollment date and by status.  A folder name can't hold an
empty text, so statuses are stored with a closing mark, which the reader takes off again; a filter on
``status`` still skips the other parts.  Which folders make up the table stands in its manifest
(:mod:`lectern.sources.parts`), so a new version can replace some parts and leave the rest alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.model import schema_of
from lectern.sources import parts
from lectern.sources.tables import table_path

MARK = "."
TABLE = "matriculas_publicadas"


def part_of(folder: str) -> tuple[int, str]:
    """Year and status of a part, from its folder's name."""
    year, status = (unquote(name.split("=", 1)[1]) for name in folder.rstrip("/").split("/")[-2:])
    return int(year), status.removesuffix(MARK)


def write_published(matriculas: DataFrame, folder: str, replaced: Iterable[tuple[int, str]] | None = None) -> None:
    """Write distinct enrollments by year and status, in course and date order within a part, as a new version.

    Without ``replaced`` they are the whole table.  With it, they take the place of those parts, and the
    other parts' files stay as they are.  Rows are dealt by ranges over the whole sort order, so that a
    large part is written by many tasks, each with files of its own.
    """
    spark = matriculas.sparkSession
    new = f"{table_path(folder, TABLE)}/versao={parts.version(spark, folder) + 1}"
    order = ["ano", "parte", "curso_id", "data_matricula", "id"]
    rows = matriculas.distinct().withColumns({"ano": F.year("data_matricula"), "parte": F.concat("status", F.lit(MARK))})
    rows.drop("status").repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("ano", "parte").parquet(new)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{new}/*/*")
    written = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    gone = None if replaced is None else set(replaced)
    kept = [p for p in parts.parts(spark, folder) if gone is not None and part_of(p) not in gone]
    parts.commit(spark, folder, [*kept, *(s.getPath().toString() for s in written)])


def read_published(spark: SparkSession, folder: str, year: int | None = None, only: Iterable[tuple[int, str]] | None = None) -> DataFrame:
    """The published enrollments with their usual columns; with ``year`` or ``only`` (year and status), just those parts."""
    schema = schema_of("matriculas")
    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name != "status")
    wanted = None if only is None else set(only)
    paths = [p for p in parts.parts(spark, folder) if wanted is None or part_of(p) in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{stored}, versao int, ano int, parte string").option("basePath", table_path(folder, TABLE)).parquet(*paths)
    if year is not None:
        rows = rows.where(F.col("ano") == year)
    return rows.withColumn("status", F.expr(f"left(parte, length(parte) - {len(MARK)})")).select(*schema.fieldNames())


def manifest(published: DataFrame) -> DataFrame:
    """One row per year and status: enrollments, first and last date, and the sum paid."""
    return published.groupBy(F.year("data_matricula").alias("ano"), "status").agg(
        F.count("*").alias("linhas"),
        F.min("data_matricula").alias("primeira_data"),
        F.max("data_matricula").alias("ultima_data"),
        F.sum("valor_pago").cast("decimal(20,2)").alias("valor_total"),
    )


def published_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """id with the whole rows ``antes`` and ``depois`` of the enrollments that differ; NULL where there is none."""
    old, new = (rows.select("id", F.struct(*before.columns).alias(name)) for rows, name in ((before, "antes"), (after, "depois")))
    return old.join(new, "id", "full").where(~F.col("antes").eqNullSafe(F.col("depois")))


def part_report(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Per part: enrollments before and after ``changes``, how many entered, left and changed in it, and whether it is written again."""
    part = {side: F.struct(F.year(f"{side}.data_matricula").alias("ano"), F.col(f"{side}.status").alias("status")) for side in ("antes", "depois")}
    stays = F.coalesce(part["antes"] == part["depois"], F.lit(False)) & F.col("antes").isNotNull() & F.col("depois").isNotNull()
    rows = [before.select(F.struct(F.year("data_matricula").alias("ano"), "status").alias("parte"), F.lit("linhas_antes").alias("o"))]
    for side, what, which in (("depois", "entraram", ~stays), ("antes", "sairam", ~stays), ("antes", "alteradas", stays)):
        rows.append(changes.where(F.col(side).isNotNull() & which).select(part[side].alias("parte"), F.lit(what).alias("o")))
    counts = ["linhas_antes", "entraram", "sairam", "alteradas"]
    counted = reduce(DataFrame.unionByName, rows).groupBy("parte").agg(*[F.count_if(F.col("o") == c).alias(c) for c in counts])
    return counted.select(
        "parte.*", "linhas_antes", (F.col("linhas_antes") + F.col("entraram") - F.col("sairam")).alias("linhas_depois"), *counts[1:],
        (F.col("entraram") + F.col("sairam") + F.col("alteradas") > 0).alias("reescrita"))
