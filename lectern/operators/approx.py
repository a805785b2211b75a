"""Approximate aggregates for very large tables.

Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``)
and quantiles its Greenwald-Khanna summary (``percentile_approx``).  Both
are partial aggregates with mergeable buffers: each task sketches its own
rows and only the sketches are shuffled, so a hot course or month costs one
sketch per task, never its raw rows in one place.

The HLL sketch keeps an exact list of hashed values while a group is small
and switches to 2^lg_k registers only when it grows, so small groups come
out exact (a plain dense register array would undercount them through
register collisions).  Once dense, the relative standard error is about
1.04 / sqrt(2^lg_k): 0.8% at lg_k = 14 and 0.4% at lg_k = 16, which keeps
each report's allowed error (5% and 2%) at five or more standard errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import month_text
from lectern.operators import facts
from lectern.sources.tables import Tables


def distinct_estimate(c: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values of ``c`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def students_per_course_approx(db: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct students per course, any status; exactly 0 without enrollments."""
    sketch = db.matriculas.groupBy(F.col("curso_id").alias("id")).agg(
        distinct_estimate("aluno_id", lg_k).alias("alunos_aprox")
    )
    return db.cursos.select("id", "titulo").join(sketch, "id", "left").select(
        "id", "titulo", F.coalesce("alunos_aprox", F.lit(0)).cast("double").alias("alunos_aprox")
    )


def distinct_students_by_month_approx(db: Tables, lg_k: int = 16) -> DataFrame:
    """Estimated distinct students starting an enrollment in each month, any year."""
    return (
        db.matriculas.groupBy(month_text("data_matricula").alias("mes"))
        .agg(distinct_estimate("aluno_id", lg_k).alias("alunos_aprox"))
        .orderBy("mes")
    )


def student_sketches(enrollments: DataFrame, lg_k: int = 14) -> DataFrame:
    """One sketch of the distinct students for each course and enrollment month (its first day, ``mes``)."""
    return enrollments.groupBy("curso_id", F.trunc("data_matricula", "month").alias("mes")).agg(F.hll_sketch_agg("aluno_id", lg_k).alias("alunos"))


def rolling_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct students of each course over the ``months`` that end with each month.

    Only the sketches are read: each is merged into the periods that hold its month, up to the latest
    month of all.  A course has a row for every month whose period holds an enrollment of it.
    """
    latest = sketches.agg(F.max("mes").alias("_ultimo"))
    until = F.least(F.add_months("mes", months - 1), F.col("_ultimo"))
    periods = sketches.crossJoin(F.broadcast(latest)).select(  # one row
        "curso_id", F.explode(F.sequence("mes", until, F.expr("interval 1 month"))).alias("fim"), "alunos")
    return periods.groupBy("curso_id", month_text("fim").alias("mes")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("alunos")).cast("double").alias("alunos_aprox"))


def lesson_watch_quantiles(db: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes watched per progress row, per course.

    Over the distinct progress ids of each course's enrollments (any
    lesson).  The rank error is at most n / accuracy; n is exact.
    """
    owners = facts.enrollments(db, "curso_id").select(F.col("id").alias("matricula_id"), "curso_id")
    return (
        facts.progress(db, "matricula_id", "tempo_assistido_minutos")
        .select("matricula_id", "tempo_assistido_minutos")
        .join(owners, "matricula_id")
        .groupBy("curso_id")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("tempo_assistido_minutos", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("curso_id", "n", F.col("_q")[0].cast("int").alias("mediana"), F.col("_q")[1].cast("int").alias("p90"))
    )
