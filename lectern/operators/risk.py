"""The risk that an enrollment will be cancelled, from its first weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import utc_midnight
from lectern.sources.tables import Tables

SIGNS = ["sem_aulas", "aulas", "minutos", "desconto", "gratuito"]


def early_signs(db: Tables, days: int = 30) -> DataFrame:
    """id, data_matricula, status and what is known of each enrollment after its first ``days``.

    Lessons count when they were completed by then; nothing that happens later plays a part.  A
    missing price or amount counts as no discount.
    """
    enrollments = db.matriculas.distinct()
    until = F.timestamp_seconds(F.unix_seconds(utc_midnight("data_matricula")) + days * 86_400)
    early = (
        db.progresso_aulas.select("id", "matricula_id", "data_conclusao", "tempo_assistido_minutos").distinct()
        .join(enrollments.select(F.col("id").alias("matricula_id"), until.alias("_ate")), "matricula_id")
        .where(F.col("data_conclusao") <= F.col("_ate"))
        .groupBy(F.col("matricula_id").alias("id"))
        .agg(F.count("*").alias("_aulas"), F.sum("tempo_assistido_minutos").alias("_minutos"))
    )
    prices = db.cursos.select(F.col("id").alias("curso_id"), F.col("preco").cast("double").alias("_preco"))
    lessons, paid = F.coalesce("_aulas", F.lit(0)), F.col("valor_pago").cast("double")
    discount = F.when(F.col("_preco") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - paid / F.col("_preco"))))
    return enrollments.join(early, "id", "left").join(prices, "curso_id", "left").select(
        "id", "data_matricula", "status", (lessons == 0).cast("double").alias("sem_aulas"), F.log1p(lessons).alias("aulas"),
        F.log1p(F.greatest(F.coalesce("_minutos", F.lit(0)), F.lit(0))).alias("minutos"), F.coalesce(discount, F.lit(0.0)).alias("desconto"),
        (F.coalesce(paid, F.lit(0.0)) <= 0).cast("double").alias("gratuito"))


def closed(signs: DataFrame) -> DataFrame:
    """The enrollments that ended, with ``cancelada`` 1 or 0."""
    return signs.where(F.col("status").isin("cancelada", "concluida")).withColumn("cancelada", (F.col("status") == "cancelada").cast("double"))


def fit_risk(signs: DataFrame, before: dt.date) -> PipelineModel | None:
    """A logistic regression on all enrollments from before that day that have ended; None without any."""
    known = closed(signs).where(F.col("data_matricula") < F.lit(before))
    if known.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=SIGNS, outputCol="sinais"), LogisticRegression(featuresCol="sinais", labelCol="cancelada", regParam=1e-4)]
    return Pipeline(stages=stages).fit(known)


def score_risk(signs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``signs`` with ``risco``, from 0 to 1; without a model every enrollment has one half."""
    if model is None:
        return signs.withColumn("risco", F.lit(0.5))
    return model.transform(signs).withColumn("risco", F.get(vector_to_array("probability"), F.lit(1))).select(*signs.columns, "risco")


def log_loss(scored: DataFrame, since: dt.date) -> DataFrame:
    """One row: how many enrollments since that day have ended, and the mean log loss of their risk."""
    risk = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("risco")))
    loss = -F.when(F.col("cancelada") == 1, F.log(risk)).otherwise(F.log(1 - risk))
    return closed(scored).where(F.col("data_matricula") >= F.lit(since)).agg(F.count("*").alias("matriculas"), F.avg(loss).alias("perda"))
