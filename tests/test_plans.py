"""Physical-plan properties: no Python in the plans, pushed filters, pruned scans, no single-task stages."""

from __future__ import annotations

import os

import pytest

from lectern.plans import audits, changes, insights, reports


def _plan(df) -> str:
    """The plan that ran: the frame's own, final after it has been collected."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


PER_ROW_QUERIES = [
    reports.enrollment_completion, reports.students_per_course, reports.instructor_summary, insights.student_transcript,
    insights.cross_course_progress, insights.lesson_completion_counts, changes.late_changes,
    changes.status_transitions, audits.validate_all, insights.email_duplicate_groups, insights.lesson_dropoff,
    insights.review_lag, insights.category_mix_by_student, insights.course_completion_time,
    insights.monthly_active_students, insights.repeat_enrollments,
]


@pytest.mark.parametrize("query", PER_ROW_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_single_task_stage(spark, root, query):
    plan = _plan(query(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition"):
        assert marker not in plan, marker


def test_year_filter_reaches_parquet(spark, root):
    plan = _plan(reports.monthly_enrollments(spark, root))
    assert "PushedFilters: [IsNotNull(data_matricula), GreaterThanOrEqual(data_matricula,2024-01-01)" in plan


def test_course_filter_reaches_every_scan(spark, root):
    plan = _plan(reports.course_report(spark, root))
    assert plan.count("EqualTo(curso_id,1)") >= 2 and "EqualTo(id,1)" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(reports.course_catalog(spark, root))
    assert "descricao" not in plan and "data_criacao" not in plan


def test_a_hot_lesson_is_split_by_skew_join(spark):
    """One lesson holding most progress rows: adaptive execution splits its join partition.

    The thresholds are lowered so that a few hundred kilobytes count as skew;
    on a cluster the defaults (256 MB and 5x the median) play the same role.
    """
    from pyspark.sql import functions as F

    from lectern.operators import integrity
    from lectern.sources.tables import Tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 200_000
        progress = spark.range(n).select(
            "id",
            (F.col("id") % 1000).alias("matricula_id"),
            F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("aula_id"),
            F.lit(False).alias("concluida"),
            F.lit(None).cast("timestamp").alias("data_conclusao"),
            (F.col("id") % 7).cast("int").alias("tempo_assistido_minutos"),
        )
        aulas = spark.range(1, 600).select(
            "id",
            F.lit(1).cast("long").alias("modulo_id"),
            F.lit("A").alias("titulo"),
            F.col("id").cast("smallint").alias("ordem"),
            F.lit(5).cast("smallint").alias("duracao_minutos"),
            F.lit("video").alias("tipo"),
        )
        result = integrity.check_watch_time(Tables({"progresso_aulas": progress, "aulas": aulas}))
        # Minutes watched run 0-6 against 5-minute lessons: only 6 exceeds (equal passes).
        expected = sum(1 for i in range(n) if i % 7 > 5)
        assert len(result.collect()) == expected
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_shuffle_partitions_follow_the_dataset_size(spark, data_dir):
    from lectern.session import size_shuffle_partitions

    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        root = os.path.join(data_dir, "sf0.1")
        size = sum(os.path.getsize(os.path.join(dirpath, f)) for dirpath, _, files in os.walk(root) for f in files)
        target = 64 * 1024
        n = size_shuffle_partitions(spark, root, target_bytes=target, expansion=1.0)
        assert n == max(spark.sparkContext.defaultParallelism, -(-size // target))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
        assert size_shuffle_partitions(spark, os.path.join(data_dir, "sf0.001")) == spark.sparkContext.defaultParallelism
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
