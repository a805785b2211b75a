"""Ready-to-run change-feed reports over a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import changes
from lectern.sources.tables import read_table

# The instant for the point-in-time enrollment state: the start of July 2024.
STATE_INSTANT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def enrollment_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    return changes.enrollment_state_as_of(
        read_table(spark, root, "matriculas"), read_table(spark, root, "mudancas_matricula"), STATE_INSTANT
    )


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_changes(read_table(spark, root, "mudancas_matricula"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return changes.status_transitions(read_table(spark, root, "matriculas"), read_table(spark, root, "mudancas_matricula"))
