"""CSV files that arrive as a table of lines, put back together and split into fields.

The lines of a file stand in id order, its header first.  Commas separate fields; double
quotes may only enclose a whole field, and a quote inside is written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: quoted as a whole, or without any quote or comma.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line; NULL when a quote is misplaced."""
    line = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(line, F.lit(f",({FIELD})"), 1)
    unquoted = F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(rf"\A(?:,{FIELD})*+\z"), unquoted)


def file_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers, with ``cabecalho`` (its file's column names) and ``campos`` (its fields).

    ``lines`` has id, arquivo_id and texto; other columns stay.  ``cabecalho`` is NULL when the
    header has a misplaced quote; ``campos`` also when there are more or fewer fields than names.
    """
    headers = lines.groupBy("arquivo_id").agg(F.min("id").alias("_primeira"), F.min_by("texto", "id").alias("_nomes"))
    headers = headers.select("arquivo_id", "_primeira", split_fields(F.col("_nomes")).alias("cabecalho"))
    fields = split_fields(F.col("texto"))
    return (
        lines.join(headers, "arquivo_id").where(F.col("id") > F.col("_primeira"))
        .withColumn("campos", fields)
        .withColumn("campos", F.when(F.size("campos") == F.size("cabecalho"), F.col("campos")))
        .drop("_primeira", "texto")
    )


def field(name: str | Column) -> Column:
    """The field that stands under ``name`` in the header; NULL when no column has that name."""
    name = F.lit(name) if isinstance(name, str) else name
    place = F.array_position("cabecalho", name)
    return F.when(place > 0, F.get("campos", place.cast("int") - 1))
