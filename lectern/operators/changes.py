"""The enrollment change feed: upsert, point-in-time state, late arrivals, transitions.

Each feed row is the full new state of one enrollment as of ``alterado_em``
(event time); ``recebido_em`` is when it arrived.  The latest change of an
enrollment is the one with the highest ``alterado_em``, ties broken by the
highest change id, whatever the arrival order.

"Latest per enrollment" is computed as a ``max`` over a struct whose
leading fields are the version, which Spark aggregates partially: each task
keeps only its own latest version per enrollment before the shuffle, so an
enrollment with very many changes costs no more than one with few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import distinct_ids, utc_instant
from lectern.model import ENROLLMENT_COLUMNS
from lectern.operators.ordered import min_after_in_group, previous_in_group
from lectern.operators.sizing import spread

STATE_COLUMNS = ENROLLMENT_COLUMNS[1:]


def versioned(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Base rows and change rows in one shape: id, version fields, state columns.

    A base row has source 0 and no event time, so any change outranks it.
    """
    return base.select(
        "id",
        F.lit(0).alias("_fonte"),
        F.lit(None).cast("timestamp").alias("alterado_em"),
        F.lit(None).cast("long").alias("_mudanca_id"),
        *STATE_COLUMNS,
    ).unionByName(
        changes.select(
            F.col("matricula_id").alias("id"),
            F.lit(1).alias("_fonte"),
            "alterado_em",
            F.col("id").alias("_mudanca_id"),
            *STATE_COLUMNS,
        )
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: the highest (source, alterado_em, change id) version, version kept."""
    top = spread(rows, "id", "alterado_em").groupBy("id").agg(
        F.max(F.struct("_fonte", "alterado_em", "_mudanca_id", *STATE_COLUMNS)).alias("_v")
    )
    return top.select("id", *[F.col(f"_v.{c}").alias(c) for c in ["_fonte", "alterado_em", "_mudanca_id", *STATE_COLUMNS]])


def apply_enrollment_changes(matriculas: DataFrame, mudancas: DataFrame) -> DataFrame:
    """The enrollment table after upserting the whole feed.

    Ids in the feed take their latest change; other ids keep their row
    (copies collapse to one); ids only in the feed are inserted; nothing is
    deleted.  Values are taken as given, even when they break a rule.
    """
    return latest_versions(versioned(matriculas, mudancas)).select(*ENROLLMENT_COLUMNS)


APPLY_ENROLLMENT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM mudancas_matricula),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY alterado_em DESC, id DESC) = 1)
SELECT matricula_id AS id, aluno_id, curso_id, data_matricula, data_conclusao, status, valor_pago FROM latest
UNION ALL
SELECT DISTINCT m.* FROM matriculas m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.matricula_id = m.id)
"""


def enrollment_state_as_of(
    matriculas: DataFrame, mudancas: DataFrame, instant: dt.datetime | str = "2024-07-01T00:00:00"
) -> DataFrame:
    """Every enrollment as it stood just before ``instant`` (read as UTC when naive).

    Only changes with alterado_em strictly before the instant count; arrival
    time plays no part.  Ids that exist only through later changes are absent.
    """
    earlier = mudancas.where(F.col("alterado_em") < utc_instant(instant))
    return apply_enrollment_changes(matriculas, earlier)


ENROLLMENT_STATE_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM mudancas_matricula WHERE alterado_em < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY alterado_em DESC, id DESC) = 1)
SELECT matricula_id AS id, aluno_id, curso_id, data_matricula, data_conclusao, status, valor_pago FROM latest
UNION ALL
SELECT DISTINCT m.* FROM matriculas m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.matricula_id = m.id)
"""


def late_changes(mudancas: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same enrollment had arrived.

    Change c is late when some change d of its enrollment has a later
    alterado_em and an earlier recebido_em.  Per enrollment, ordered by
    event time, that is: the smallest arrival time among strictly later
    events is before c's own arrival.  Copies are collapsed first, and the
    ordered scan is split over partitions even for an enrollment with a very
    large number of changes (:mod:`lectern.operators.ordered`).
    """
    changes = distinct_ids(mudancas, "matricula_id", "alterado_em", "recebido_em")
    scanned = min_after_in_group(changes, "matricula_id", "alterado_em", "recebido_em", "_primeira_chegada_posterior")
    return scanned.where(F.col("_primeira_chegada_posterior") < F.col("recebido_em")).select(
        "id", "matricula_id", "alterado_em", "recebido_em"
    )


LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT id, matricula_id, alterado_em, recebido_em FROM mudancas_matricula)
SELECT c.id, c.matricula_id, c.alterado_em, c.recebido_em FROM c
WHERE EXISTS (SELECT 1 FROM c d WHERE d.matricula_id = c.matricula_id
              AND d.alterado_em > c.alterado_em AND d.recebido_em < c.recebido_em)
"""


def status_transitions(matriculas: DataFrame, mudancas: DataFrame) -> DataFrame:
    """How often enrollments move from one status to another in the feed.

    Each distinct change, in (alterado_em, id) order per enrollment, makes
    the pair (previous status, its status); the first change pairs with the
    enrollment's status in the base table (NULL when it is not there).  The
    previous change is found by an ordered scan that stays parallel within
    a single enrollment (:mod:`lectern.operators.ordered`).
    """
    changes = distinct_ids(mudancas, "matricula_id", "alterado_em", "status")
    ordered = previous_in_group(changes, "matricula_id", ["alterado_em", "id"], "status", "_anterior", "_primeira").select(
        "matricula_id", F.col("status").alias("para"), "_anterior", "_primeira"
    )
    base = distinct_ids(matriculas, "status").select(F.col("id").alias("matricula_id"), F.col("status").alias("_base"))
    firsts = ordered.where("_primeira").join(base, "matricula_id", "left").select(
        F.col("_base").alias("de"), "para"
    )
    rest = ordered.where(~F.col("_primeira")).select(F.col("_anterior").alias("de"), "para")
    return firsts.unionByName(rest).groupBy("de", "para").agg(F.count("*").alias("qtd"))


STATUS_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT id, matricula_id, status, alterado_em FROM mudancas_matricula),
o AS (SELECT c.*, lag(status) OVER w AS prev, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY matricula_id ORDER BY alterado_em, id)),
b AS (SELECT DISTINCT id, status FROM matriculas)
SELECT CASE WHEN o.rn = 1 THEN b.status ELSE o.prev END AS de, o.status AS para, CAST(count(*) AS BIGINT) AS qtd
FROM o LEFT JOIN b ON b.id = o.matricula_id AND o.rn = 1
GROUP BY 1, 2
"""
