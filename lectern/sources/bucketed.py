"""Tables stored in buckets of their join key, so that joining them needs no shuffle.

Enrollments are dealt by id, progress and reviews by the enrollment they belong to.  Joins between
them, and groupings by enrollment, then work bucket by bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lectern.model import schema_of
from lectern.sources.tables import Tables, table_path

BUCKET_KEYS = {"matriculas": "id", "progresso_aulas": "matricula_id", "avaliacoes": "matricula_id"}


def _registered(spark: SparkSession, folder: str, table: str, buckets: int) -> str:
    """A catalog name, new in this session, for the table's bucketed files."""
    name, key = f"{table}_{uuid.uuid4().hex}", BUCKET_KEYS[table]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of(table))
    location = table_path(folder, table).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def write_bucketed(df: DataFrame, folder: str, table: str, buckets: int) -> None:
    """Write one of the tables above into ``folder``, a file for each bucket.

    Choose ``buckets`` so that one fits a task's memory; all tables of a folder need the same number.
    """
    spark = df.sparkSession
    df.select(*schema_of(table).fieldNames()).repartition(buckets, BUCKET_KEYS[table]).write.insertInto(_registered(spark, folder, table, buckets))


def read_bucketed(spark: SparkSession, folder: str, table: str, buckets: int) -> DataFrame:
    """A table of ``write_bucketed``, in any session."""
    return spark.table(_registered(spark, folder, table, buckets))


def bucketed_tables(db: Tables, folder: str, buckets: int) -> Tables:
    """``db`` with enrollments, progress and reviews written to ``folder`` in buckets and read from there."""
    for table in BUCKET_KEYS:
        write_bucketed(db[table], folder, table, buckets)
    return db.replace(**{t: read_bucketed(db[t].sparkSession, folder, t, buckets) for t in BUCKET_KEYS})
