"""Values read from text: exact formats, NULL for everything else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
MONEY_TEXT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def date_from_text(text: Column) -> Column:
    """A real date written as yyyy-MM-dd."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def time_from_text(text: Column) -> Column:
    """A real time written as yyyy-MM-dd HH:mm:ss, read as UTC whatever the session time zone."""
    well_formed = text.rlike(TIME_TEXT) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    utc = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.when(well_formed, utc)


def value_from_text(text: Column, kind: T.DataType) -> Column:
    """``text`` read as a column type of the platform's tables.

    Integers are digits within the type's range, decimals have at most two places, either
    may be negative; booleans are ``true`` or ``false``.
    """
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return date_from_text(text)
    if isinstance(kind, T.TimestampType):
        return time_from_text(text)
    if isinstance(kind, T.BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    return F.when(text.rlike(MONEY_TEXT if isinstance(kind, T.DecimalType) else INTEGER_TEXT), text.try_cast(kind))
