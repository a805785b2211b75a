"""Operators bound to a dataset folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.tables import Tables


def over_folder(operator: Callable[..., DataFrame], **parameters: object) -> Callable[[SparkSession, str], DataFrame]:
    """``operator`` as a function of (session, folder of the tables), with these parameters."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        return operator(Tables.read(spark, root), **parameters)

    run.__name__, run.__doc__ = operator.__name__, operator.__doc__
    return run
