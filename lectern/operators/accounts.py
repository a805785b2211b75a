"""Student accounts of one person, found by their e-mail address and merged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import shared_root


class Merge(NamedTuple):
    """``accounts``: what happens to each surplus account; ``moves``: enrollments and their new student."""

    accounts: DataFrame
    moves: DataFrame


def surplus_accounts(alunos: DataFrame) -> DataFrame:
    """(id, mantido_id) of every account whose lower-cased address an account of lower id has too.

    The shared addresses are written out before the join, so that one address on a
    large share of all accounts can be split over tasks.
    """
    shared_root(alunos.sparkSession)
    people = alunos.select("id", F.lower("email").alias("endereco")).where("endereco is not null").distinct()
    shared = people.groupBy("endereco").agg(F.min("id").alias("mantido_id"), F.max("id").alias("_ultimo")).where(
        "mantido_id < _ultimo").drop("_ultimo").checkpoint()
    return people.join(shared, "endereco").where("id <> mantido_id").select("id", "mantido_id")


def merge_accounts(alunos: DataFrame, matriculas: DataFrame) -> Merge:
    """Decide which enrollments of surplus accounts move to the account that is kept.

    Of the enrollments in one course, the one with the lowest id moves, and none
    when the kept account has the course already; the others stay as conflicts.  An
    account is removed only when none of its enrollments stays.
    """
    surplus = surplus_accounts(alunos).checkpoint()
    enrolled = matriculas.select(F.col("id").alias("matricula_id"), "aluno_id", "curso_id").distinct()
    leaving = enrolled.join(surplus.withColumnRenamed("id", "aluno_id"), "aluno_id").select(
        "matricula_id", "aluno_id", "curso_id", "mantido_id", F.lit(False).alias("_tem"))
    kept = surplus.select(F.col("mantido_id").alias("aluno_id")).distinct()
    staying = enrolled.join(kept, "aluno_id").select(
        "matricula_id", "aluno_id", "curso_id", F.col("aluno_id").alias("mantido_id"), F.lit(True).alias("_tem"))
    moves = (
        leaving.union(staying)
        .groupBy("mantido_id", "curso_id")
        .agg(F.max("_tem").alias("_tem"), F.min(F.struct("matricula_id", "aluno_id")).alias("_primeira"))
        .where("not _tem")
        .select("_primeira.matricula_id", "_primeira.aluno_id", "mantido_id")
        .checkpoint()
    )
    moved = moves.groupBy("aluno_id").agg(F.count("*").alias("_m"))
    total = leaving.groupBy("aluno_id").agg(F.count("*").alias("_n"))
    counts = total.join(moved, "aluno_id", "left").withColumnRenamed("aluno_id", "id")
    moved, total = F.coalesce("_m", F.lit(0)), F.coalesce("_n", F.lit(0))
    accounts = surplus.join(counts, "id", "left").select(
        "id", "mantido_id", moved.alias("movidas"), (total - moved).alias("conflitos"), (total == moved).alias("removido"))
    return Merge(accounts, moves.select("matricula_id", "mantido_id"))
