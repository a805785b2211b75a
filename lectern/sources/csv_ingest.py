"""Checked bulk ingest of CSV files into a platform table.

A CSV file is read with every column as text, so nothing is lost or guessed
by the reader.  Each value is then converted to its declared type with
``try_cast``; a non-empty value that does not convert breaks the type rule
(``'<column>:tipo'``), and the converted rows are judged by the table's
row-level rules.  The result is two DataFrames: typed valid rows, and the
rejected text rows with the sorted list of rules they break.  Key and
reference rules need the whole table and are left to
:func:`lectern.operators.maintain.append_rows`.

Spark's CSV reader reads an empty field, quoted or not, as NULL, so an
empty required value breaks the not-null rule rather than the non-blank one.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.exprs import as_date
from lectern.model import TABLES
from lectern.operators.integrity import ROW_FAMILIES, row_rules

LINE = "linha_original"


def read_csv_text(spark: SparkSession, path: str, table: str, header: bool = True) -> DataFrame:
    """A CSV file with the table's columns, all as text, and the whole line where its fields don't fit.

    With a header, columns are matched by name, in any order; a header with a wrong,
    repeated or missing name refuses the file (ValueError), except that columns the
    table may leave empty can be absent.  Files of one folder must agree in their
    headers.  Lines with too many or too few fields keep their text in ``LINE``.
    """
    spec = TABLES[table]
    names = list(spec.columns)
    if header:
        first = spark.read.text(path).first()  # a header, as every file starts with one
        names = next(csv.reader([first[0].removeprefix("\ufeff")]), []) if first else names
        if len(set(names)) < len(names) or set(names) - set(spec.columns) or set(spec.required) - set(names):
            raise ValueError(f"header {names} does not fit the columns of {table}: {list(spec.columns)}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, LINE]])
    text = (
        spark.read.schema(schema).option("header", header).option("enforceSchema", not header)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", LINE).option("columnPruning", False).csv(path)
    )
    return text.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in spec.columns], LINE)


def check_csv_rows(text: DataFrame, table: str, as_of: dt.date | str = "2024-08-31") -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected text rows with ``regras``) for text rows of ``table``.

    A line kept whole in ``LINE`` has the wrong number of fields: it breaks the rule
    ``linha:campos`` and no other, since its values may stand in the wrong columns.
    """
    spec = TABLES[table]
    text = text if LINE in text.columns else text.withColumn(LINE, F.lit(None).cast("string"))
    typed = text.select(
        LINE,
        *[F.col(f.name).alias(f"_texto_{f.name}") for f in spec.schema.fields],
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in spec.schema.fields],
    )
    type_rules = [
        F.when(F.col(f"_texto_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f"{f.name}:tipo"))
        for f in spec.schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    missing = [F.when(F.col(f"_texto_{c}").isNull(), F.lit(f"{c}:nulo")) for c in spec.required]
    families = tuple(f for f in ROW_FAMILIES if f != "not_null")
    value_rules = [F.when(failed, F.lit(label)) for label, failed in row_rules(spec, families, as_date(as_of))]
    broken = F.array_sort(F.array_distinct(F.array_compact(F.array(*missing, *type_rules, *value_rules))))
    labelled = typed.withColumn("regras", F.when(F.col(LINE).isNotNull(), F.array(F.lit("linha:campos"))).otherwise(broken))
    valid = labelled.where(F.size("regras") == 0).select(*spec.columns)
    rejected = labelled.where(F.size("regras") > 0).select(
        *[F.col(f"_texto_{c}").alias(c) for c in spec.columns], LINE, "regras"
    )
    return valid, rejected


def read_csv_checked(
    spark: SparkSession, path: str, table: str, as_of: dt.date | str = "2024-08-31", header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file as ``table`` rows and split it into valid and rejected rows."""
    return check_csv_rows(read_csv_text(spark, path, table, header), table, as_of)
