"""Jobs that keep enrollments and accounts in order; each writes new tables and leaves the old ones as they are."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.exprs import utc_instant
from lectern.operators import approx, lifecycle, risk
from lectern.operators.accounts import merge_accounts
from lectern.session import job_folder
from lectern.sources import parts
from lectern.sources.published import manifest, part_report, published_changes, read_published, write_published
from lectern.sources.storage import write_table
from lectern.sources.tables import Tables, read_table, table_path


def publish_enrollments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the enrollments in parts by year and status; returns the manifest of the written parts."""
    folder = out or job_folder(spark, "publish_enrollments")
    write_published(read_table(spark, root, "matriculas"), folder)
    write_table(manifest(read_published(spark, folder)), folder, "manifesto")
    return spark.read.parquet(table_path(folder, "manifesto"))


def refresh_published_enrollments(
    spark: SparkSession, root: str, out: str | None = None, since: dt.datetime = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Bring the published enrollments in ``out`` up to date with the events received ``since`` then.

    Where nothing is published yet, the table is first published as the earlier events left it.  Only
    enrollments with new events are looked at, and only the parts they leave, enter or change in are
    written again.  Returns how many enrollments each part had and has, entered, left and changed.
    """
    folder = out or job_folder(spark, "refresh_published_enrollments")
    tables = [read_table(spark, root, t) for t in ("matriculas", "mudancas_matricula", "exclusoes_matricula")]
    recent = F.col("recebido_em") >= utc_instant(since)
    if not parts.version(spark, folder):
        write_published(lifecycle.remaining_enrollments(lifecycle.synced_enrollments(tables[0], *[t.where(~recent) for t in tables[1:]])), folder)
    before = read_published(spark, folder)
    touched = reduce(DataFrame.union, [t.where(recent).select(F.col("matricula_id").alias("id")) for t in tables[1:]]).distinct()
    own = [tables[0].join(touched, "id", "left_semi"), *[t.join(touched, t["matricula_id"] == touched["id"], "left_semi") for t in tables[1:]]]
    after = lifecycle.remaining_enrollments(lifecycle.synced_enrollments(*own))
    run = f"{folder}/execucoes/{parts.version(spark, folder) + 1:08d}-{uuid.uuid4().hex}"
    write_table(published_changes(before.join(touched, "id", "left_semi"), after), run, "alteradas")
    changed = spark.read.parquet(table_path(run, "alteradas"))
    write_table(part_report(before, changed), run, "resumo")
    report = spark.read.parquet(table_path(run, "resumo"))
    rewritten = [(r.ano, r.status) for r in report.where("reescrita").collect()]  # a row for each part
    if rewritten:
        inside = reduce(Column.__or__, [(F.year("data_matricula") == year) & (F.col("status") == status) for year, status in rewritten])
        rows = read_published(spark, folder, only=rewritten).join(changed, "id", "left_anti").unionByName(changed.where("depois is not null").select("depois.*"))
        write_published(rows.where(inside), folder, replaced=rewritten)
    write_table(manifest(read_published(spark, folder)), run, "manifesto")
    return report


def course_reach(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approximate distinct students of each course over the last twelve months, for every month.

    One summary for each course and month is stored (``resumos``, in folders by month); all periods are
    answered from these alone, and new enrollments only change the summaries of their own months.
    """
    folder = out or job_folder(spark, "course_reach")
    approx.student_sketches(read_table(spark, root, "matriculas")).write.partitionBy("mes").parquet(f"{folder}/resumos")
    return approx.rolling_reach(spark.read.schema("curso_id bigint, alunos binary, mes date").parquet(f"{folder}/resumos"))


def cancellation_risk(
    spark: SparkSession, root: str, out: str | None = None, fitted_before: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """The risk that each enrollment will be cancelled, from its first 30 days.

    The model is fitted on enrollments from before ``fitted_before`` and saved (``modelo``), so that new
    ones can be scored with it; its log loss on the later ones is written to ``avaliacao``.
    """
    folder = out or job_folder(spark, "cancellation_risk")
    write_table(risk.early_signs(Tables.read(spark, root)), folder, "sinais")
    signs = spark.read.parquet(table_path(folder, "sinais"))
    model = risk.fit_risk(signs, fitted_before)
    if model is not None:
        model.save(f"{folder}/modelo")
        model = PipelineModel.load(f"{folder}/modelo")  # a fitted model refers to its session, which can't be sent to tasks
    scored = risk.score_risk(signs, model)
    write_table(risk.log_loss(scored, fitted_before), folder, "avaliacao")
    return scored.select("id", "risco")


def enrollment_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every period of every enrollment's recorded state, written as a table."""
    folder = out or job_folder(spark, "enrollment_history")
    tables = [read_table(spark, root, t) for t in ("matriculas", "mudancas_matricula", "exclusoes_matricula")]
    write_table(lifecycle.enrollment_history(*tables), folder, "historico")
    return spark.read.parquet(table_path(folder, "historico"))


def merge_duplicate_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge accounts that share an e-mail address, and move their enrollments.

    Writes the new tables ``alunos`` and ``matriculas``, the merged accounts
    (``contas``, which it returns) and the enrollments that had to stay (``conflitos``).
    """
    folder = out or job_folder(spark, "merge_duplicate_students")
    alunos, matriculas = read_table(spark, root, "alunos"), read_table(spark, root, "matriculas")
    merge = merge_accounts(alunos, matriculas)
    write_table(merge.accounts, folder, "contas")
    accounts = spark.read.parquet(table_path(folder, "contas"))
    write_table(alunos.join(accounts.where("removido"), "id", "left_anti"), folder, "alunos")
    moves = merge.moves.withColumnRenamed("matricula_id", "id")
    student = F.coalesce("mantido_id", "aluno_id")
    write_table(matriculas.join(moves, "id", "left").withColumn("aluno_id", student).select(*matriculas.columns), folder, "matriculas")
    surplus = accounts.where("conflitos > 0").select(F.col("id").alias("aluno_id"), "mantido_id")
    stay = read_table(spark, folder, "matriculas").distinct().join(surplus, "aluno_id")
    write_table(stay, folder, "conflitos")
    return accounts
