"""Bulk corrections of lesson progress, accepted or refused batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date
from lectern.model import TABLES
from lectern.operators.integrity import row_rules
from lectern.session import shared_root
from lectern.sources.tables import Tables

VALUES = ("concluida", "data_conclusao", "tempo_assistido_minutos")


def judge_corrections(db: Tables, corrections: DataFrame, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Each correction with the rules its updated row would break, and whether it is applied.

    ``corrections`` has progresso_id, lote_id and new values.  A given ``concluida``
    replaces the completion date too; given minutes replace the minutes and are held
    against the lesson's length.  One broken rule refuses the whole batch (lote_id).
    The last three columns are the progress row's values afterwards.
    """
    progress = db.progresso_aulas.select(
        F.col("id").alias("progresso_id"), "aula_id", *[F.col(c).alias(f"_{c}") for c in VALUES]).distinct()
    lessons = db.aulas.select(F.col("id").alias("aula_id"), F.col("duracao_minutos").alias("_duracao"))
    completes, retimes = F.col("concluida").isNotNull(), F.col("tempo_assistido_minutos").isNotNull()
    joined = (
        corrections.withColumn("_retimes", retimes)
        .join(progress, "progresso_id", "left")
        .withColumns({
            "concluida": F.when(completes, F.col("concluida")).otherwise(F.col("_concluida")),
            "data_conclusao": F.when(completes, F.col("data_conclusao")).otherwise(F.col("_data_conclusao")),
            "tempo_assistido_minutos": F.coalesce("tempo_assistido_minutos", "_tempo_assistido_minutos"),
        })
        .join(lessons, "aula_id", "left")
    )
    unknown = F.col("_concluida").isNull()
    too_long = F.col("tempo_assistido_minutos") > F.col("_duracao")
    rules = row_rules(TABLES["progresso_aulas"], ("ranges", "consistency"), as_date(as_of))
    broken = [F.when(failed, F.lit(label)) for label, failed in rules]
    broken += [F.when(F.col("_retimes") & F.col("_duracao").isNull(), F.lit("aula_id:inexistente")),
               F.when(F.col("_retimes") & too_long, F.lit("tempo_assistido_minutos:excede"))]
    rules = F.when(unknown, F.array(F.lit("progresso_id:inexistente"))).otherwise(F.array_sort(F.array_compact(F.array(*broken))))
    # Both written out first: joined as stored tables, and once, a batch with most rows is split over tasks.
    shared_root(corrections.sparkSession)
    judged = joined.withColumn("regras", rules).checkpoint()
    refused = judged.where(F.size("regras") > 0).select("lote_id").distinct().withColumn("_recusado", F.lit(True)).checkpoint()
    judged = judged.join(refused, "lote_id", "left").withColumn("aplicada", F.col("_recusado").isNull())
    after = [F.when(F.col("aplicada"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in VALUES]
    return judged.select("progresso_id", "lote_id", "aplicada", "regras", *after)


def apply_corrections(progress: DataFrame, judged: DataFrame) -> DataFrame:
    """The progress table with the applied corrections of ``judge_corrections`` in place."""
    new = judged.where("aplicada").select(F.col("progresso_id").alias("id"), F.lit(True).alias("_nova"), *[
        F.col(c).alias(f"_{c}") for c in VALUES])
    return progress.join(new, "id", "left").select(*[
        F.when(F.col("_nova"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in VALUES else F.col(c) for c in progress.columns])
