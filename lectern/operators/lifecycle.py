"""Enrollments as changes and deletions leave them.

Both feeds hold events with a time of their own: a change (alterado_em) gives an enrollment's full
new state, a deletion (excluido_em) ends it.  At one instant a deletion outweighs changes, and
the highest id wins among changes.  Arrival order and repeated rows play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.model import ENROLLMENT_COLUMNS
from lectern.operators.changes import STATE_COLUMNS, versioned
from lectern.operators.ordered import previous_in_group
from lectern.operators.sizing import spread

EVENT = ["_fonte", "alterado_em", "_excluida", "_mudanca_id"]  # from weakest to strongest
BEFORE_ALL = -1 << 62  # stands for the time of a state without an event


def enrollment_events(matriculas: DataFrame, mudancas: DataFrame, exclusoes: DataFrame) -> DataFrame:
    """Enrollments (_fonte 0), changes and deletions in one shape; the greatest ``EVENT`` of an id decides."""
    states = versioned(matriculas, mudancas).withColumn("_excluida", F.lit(False))
    deletions = exclusoes.select(
        F.col("matricula_id").alias("id"), F.lit(1).alias("_fonte"), F.col("excluido_em").alias("alterado_em"), F.lit(True).alias("_excluida"))
    return states.unionByName(deletions, allowMissingColumns=True)


def synced_enrollments(matriculas: DataFrame, mudancas: DataFrame, exclusoes: DataFrame) -> DataFrame:
    """Every id of the table and the feeds: its final state, ``acao`` and whether it was in the table.

    acao is ``excluida`` (gone; the state is NULL), ``inserida``, ``alterada`` or ``mantida``.
    """
    latest = spread(enrollment_events(matriculas, mudancas, exclusoes), "id", "alterado_em").groupBy("id").agg(
        F.max(F.struct(*EVENT, *STATE_COLUMNS)).alias("_v"), (F.min("_fonte") == 0).alias("existia"))
    action = (
        F.when(F.col("_v._excluida"), F.lit("excluida")).when(~F.col("existia"), F.lit("inserida"))
        .when(F.col("_v._fonte") == 1, F.lit("alterada")).otherwise(F.lit("mantida"))
    )
    return latest.select("id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS], action.alias("acao"), "existia")


def remaining_enrollments(synced: DataFrame) -> DataFrame:
    """The enrollment table after ``synced_enrollments``."""
    return synced.where("acao <> 'excluida'").select(*ENROLLMENT_COLUMNS)


def removed_dependants(gone: DataFrame, progress: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per deleted enrollment (``gone``: matricula_id) that had any: how many progress rows and reviews go with it."""
    rows = progress.select("matricula_id", F.col("id").alias("_progresso"), F.lit(None).cast("long").alias("_avaliacao")).unionByName(
        reviews.select("matricula_id", F.lit(None).cast("long").alias("_progresso"), F.col("id").alias("_avaliacao")))
    return rows.join(gone, "matricula_id", "left_semi").groupBy(F.col("matricula_id").alias("id")).agg(
        F.count_distinct("_progresso").alias("progresso_removido"), F.count_distinct("_avaliacao").alias("avaliacoes_removidas"))


def enrollment_history(matriculas: DataFrame, mudancas: DataFrame, exclusoes: DataFrame) -> DataFrame:
    """One row per enrollment and longest period in which its state stood: id, inicio, fim and the state.

    ``inicio`` is NULL for a state of the table itself, ``fim`` for one that still stands.  A change to
    equal values, or a deletion of what doesn't exist, starts and ends nothing.  The events of one
    enrollment are scanned in order over many tasks (:mod:`lectern.operators.ordered`).
    """
    instant = F.coalesce(F.unix_micros("alterado_em"), F.lit(BEFORE_ALL))
    moments = enrollment_events(matriculas, mudancas, exclusoes).groupBy("id", instant.alias("_instante")).agg(
        F.max(F.struct("_excluida", "_mudanca_id", *STATE_COLUMNS)).alias("_v"))
    state = F.when(~F.col("_v._excluida"), F.struct(*[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS]))
    moments = moments.select("id", "_instante", F.struct(state.alias("estado")).alias("_estado"))
    seen = previous_in_group(moments, "id", ["_instante"], "_estado", "_antes", "_primeiro")
    turns = seen.where(~F.col("_estado.estado").eqNullSafe(F.col("_antes.estado"))).select(
        "id", "_instante", "_estado", (-F.col("_instante")).alias("_de_tras"))
    periods = previous_in_group(turns, "id", ["_de_tras"], "_instante", "_fim", "_ultimo").where("_estado.estado is not null")
    begin = F.when(F.col("_instante") > BEFORE_ALL, F.timestamp_micros("_instante"))
    return periods.select("id", begin.alias("inicio"), F.timestamp_micros("_fim").alias("fim"), "_estado.estado.*")
