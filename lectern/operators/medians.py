"""Exact medians of whole-day counts per group, without gathering a group in one task.

``percentile`` and ``median`` sort every value of a group inside one task,
so a group holding a large share of all rows becomes one huge task.  When
the values are whole numbers from a narrow range (days between two dates),
the same exact answer comes from a histogram: values are counted per
(group, value) -- a partial aggregation that spreads a hot group over all
tasks -- and the middle values are read off the running counts of the
histogram, whose size per group is bounded by the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_days(values: DataFrame, group: str, value: str, count_as: str) -> DataFrame:
    """Per ``group``: row count, exact median, minimum and maximum of the integer column ``value``.

    Rows with a NULL value are ignored.  For an even count the median is the
    mean of the two middle values, so it is returned as ``decimal(12,1)``
    under the name ``mediana_dias``; the extremes are ``min_dias`` and
    ``max_dias``, and the count is named ``count_as``.
    """
    histogram = (
        values.where(F.col(value).isNotNull())
        .groupBy(group, F.col(value).alias("_v"))
        .agg(F.count("*").alias("_n"))
    )
    whole = Window.partitionBy(group)
    running = histogram.select(
        group, "_v", "_n",
        F.sum("_n").over(whole.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_ate"),
        F.sum("_n").over(whole).alias("_total"),
    )
    # 0-based positions of the middle values in the sorted list: equal for an odd count.
    low = F.floor((F.col("_total") - 1) / 2)
    high = F.ceil((F.col("_total") - 1) / 2)

    def holds(position: F.Column) -> F.Column:
        return (F.col("_ate") - F.col("_n") <= position) & (position < F.col("_ate"))

    return (
        running.groupBy(group)
        .agg(
            F.max("_total").alias("_total"),
            F.sum(F.when(holds(low), F.col("_v"))).alias("_baixo"),
            F.sum(F.when(holds(high), F.col("_v"))).alias("_alto"),
            F.min("_v").alias("min_dias"),
            F.max("_v").alias("max_dias"),
        )
        .select(
            group,
            F.col("_total").cast("long").alias(count_as),
            ((F.col("_baixo") + F.col("_alto")).cast("decimal(12,0)") / 2).cast("decimal(12,1)").alias("mediana_dias"),
            "min_dias",
            "max_dias",
        )
    )
