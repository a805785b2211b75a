"""Table maintenance as DataFrame transformations.

Parquet tables have no UPDATE, DELETE or MERGE, so every change here is a
pure transformation that returns new DataFrames; a job then writes them
as a new table version (see :mod:`lectern.plans.jobs`).

* :func:`apply_defaults` fills omitted columns the way the platform's
  schema does.
* :func:`assign_ids` numbers new rows densely in a given order, fully
  distributed (no single-task window).
* :func:`insert_if_absent` is an idempotent keyed insert.
* :func:`delete_blockers` / :func:`delete_cascade` follow the restrict and
  cascade rules between the nine tables.
* :func:`update_rows` is a keyed update that re-checks the changed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.exprs import utc_instant
from lectern.model import TABLES
from lectern.session import shared_root
from lectern.sources.tables import Tables

# Columns the platform fills when an insert omits them.  "now" is the
# moment of the insert; an explicit NULL is kept (and fails the NOT NULL rule).
DEFAULTS: dict[str, dict[str, object]] = {
    "alunos": {"data_cadastro": "now"},
    "cursos": {"data_criacao": "now"},
    "avaliacoes": {"data_avaliacao": "now"},
    "progresso_aulas": {"concluida": False, "tempo_assistido_minutos": 0},
}

# Child references that forbid deleting the parent row.
RESTRICT: dict[str, list[tuple[str, str]]] = {
    "categorias": [("cursos", "categoria_id")],
    "instrutores": [("cursos", "instrutor_id")],
    "alunos": [("matriculas", "aluno_id")],
    "cursos": [("matriculas", "curso_id"), ("avaliacoes", "curso_id")],
}

# Child references whose rows are removed together with the parent row.
CASCADE: dict[str, list[tuple[str, str]]] = {
    "cursos": [("modulos", "curso_id")],
    "modulos": [("aulas", "modulo_id")],
    "aulas": [("progresso_aulas", "aula_id")],
    "matriculas": [("progresso_aulas", "matricula_id"), ("avaliacoes", "matricula_id")],
}


class BatchRejected(Exception):
    """A checked change broke table rules and was not applied; ``violations`` lists them."""

    def __init__(self, violations: DataFrame) -> None:
        super().__init__("the change breaks table rules; nothing was applied")
        self.violations = violations


class DeleteBlocked(Exception):
    """Raised when restrict rules forbid a delete; ``blockers`` lists the rows."""

    def __init__(self, blockers: DataFrame, count: int) -> None:
        super().__init__(f"{count} rows forbid the delete")
        self.blockers = blockers


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime | dt.date | str) -> DataFrame:
    """Rows in the table's schema, with omitted columns filled by their defaults.

    Only columns absent from ``rows`` are filled; optional columns that are
    absent become NULL.  Present columns are cast to their declared types.
    """
    spec = TABLES[table]
    present = set(rows.columns)
    out = []
    for f in spec.schema.fields:
        if f.name in present:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = DEFAULTS.get(table, {}).get(f.name)
        value = utc_instant(now) if default == "now" else F.lit(default)
        out.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*out)


def assign_ids(
    rows: DataFrame, order_by: Sequence[str | Column], start: int = 1, id_col: str = "id"
) -> DataFrame:
    """Give rows the ids start, start+1, ... in ``order_by`` order, with no gaps.

    ``order_by`` must be a total order (unique per row) for the ids to be
    reproducible.  Rows are range-partitioned and sorted on the order, each
    row's position inside its partition comes from its partition-local row
    counter, and each partition's offset is the running total of the
    partition sizes.  The tagged rows are checkpointed to the shared
    checkpoint folder first, so the sizes and the rows are read from the
    same frozen partitions (a re-planned or re-sampled shuffle could
    otherwise split them differently).  The offsets table has one row per
    partition, a size bounded by the partition count and not by the data,
    so it is broadcast.
    """
    shared_root(rows.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id().cast("long")
    tagged = (
        ranged.withColumn("_parte", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_parte").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_parte").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_parte", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (
        tagged.join(F.broadcast(offsets), "_parte")
        .withColumn(id_col, F.col("_base") + F.col("_pos") + F.lit(start))
        .drop("_parte", "_pos", "_base")
    )


def insert_if_absent(
    existing: DataFrame, rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Insert rows whose key is not yet present; within the batch the first row wins.

    Returns (new table, inserted rows).  Running it again with the same rows
    on the new table inserts nothing.
    """
    cols = rows.columns
    first = (
        rows.groupBy(*key)
        .agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("_r"))
        .select("_r.*")
    )
    inserted = first.join(existing.select(*key).distinct(), list(key), "left_anti").select(*cols)
    return existing.unionByName(inserted), inserted


def delete_blockers(db: Tables, table: str, ids: DataFrame) -> DataFrame:
    """Rows that forbid deleting the rows of ``table`` whose id is in ``ids``.

    One row per distinct blocking row: (tabela, id, <referencing column>),
    the last being the id of the row it blocks.
    """
    targets = ids.select(F.col("id").alias("_alvo")).distinct()
    parts = []
    for child, column in RESTRICT.get(table, []):
        parts.append(
            db[child]
            .select("id", column)
            .join(targets, F.col(column) == F.col("_alvo"), "left_semi")
            .select(F.lit(child).alias("tabela"), "id", column)
            .distinct()
        )
    if not parts:
        return ids.sparkSession.createDataFrame([], "tabela string, id bigint, alvo_id bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_targets(db: Tables, table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Ids to remove per table when deleting ``ids`` from ``table`` with its dependants.

    Only existing rows are returned; a table reached by two paths (progress,
    through lessons and through enrollments) gets the union of both.
    """
    found: dict[str, DataFrame] = {}
    frontier = [(table, db[table].join(ids.select("id").distinct(), "id", "left_semi").select("id"))]
    while frontier:
        name, removed = frontier.pop(0)
        found[name] = removed if name not in found else found[name].unionByName(removed)
        for child, column in CASCADE.get(name, []):
            child_ids = (
                db[child]
                .select("id", column)
                .join(removed.select(F.col("id").alias(column)), column, "left_semi")
                .select("id")
            )
            frontier.append((child, child_ids))
    return {name: ids_.distinct() for name, ids_ in found.items()}


def delete_cascade(db: Tables, table: str, ids: DataFrame) -> tuple[Tables, dict[str, DataFrame]]:
    """Remove rows and their dependants; fails as a whole if any row forbids it.

    Returns the changed dataset and, per affected table, the removed ids.
    Blockers are looked for before anything is removed.
    """
    blockers = delete_blockers(db, table, ids)
    count = blockers.count()
    if count:
        raise DeleteBlocked(blockers, count)
    targets = cascade_targets(db, table, ids)
    changed = {name: db[name].join(removed, "id", "left_anti") for name, removed in targets.items()}
    return db.replace(**changed), targets


def update_rows(db: Tables, table: str, changes: DataFrame) -> tuple[Tables, DataFrame]:
    """Keyed update: set the given columns of the rows whose id is in ``changes``.

    ``changes`` has ``id`` and the columns to set; other columns keep their
    values.  Returns the changed dataset and the updated rows, ready to be
    re-checked by the caller with the table's rules.
    """
    target = db[table]
    set_cols = [c for c in changes.columns if c != "id"]
    incoming = changes.select("id", *[F.col(c).alias(f"_novo_{c}") for c in set_cols], F.lit(True).alias("_alterada"))
    merged = target.join(incoming, "id", "left").select(
        *[
            F.when(F.col("_alterada"), F.col(f"_novo_{c}")).otherwise(F.col(c)).cast(f.dataType).alias(c)
            if c in set_cols
            else F.col(c)
            for f in target.schema.fields
            for c in [f.name]
        ],
        "_alterada",
    )
    updated = merged.where(F.col("_alterada")).drop("_alterada")
    return db.replace(**{table: merged.drop("_alterada")}), updated


def changed_row_violations(
    db: Tables, table: str, changed: DataFrame, set_columns: Sequence[str] | None = None,
    as_of: dt.date | str = "2024-08-31",
) -> DataFrame:
    """Violations that new or changed rows of ``table`` would bring, given the rest of ``db``.

    ``db[table]`` must already hold the changed rows.  Row rules run on the
    changed rows; key rules on the table rows sharing an id or key value
    with them; references for the changed rows only.  The review and watch-time
    lookups run only when a column they read is set (``set_columns`` None
    means every column), so shortening a lesson never re-judges old progress.
    """
    from lectern.operators import integrity

    ids = changed.select("id").distinct()
    found = integrity.batch_violations(db[table], table, changed, as_of).unionByName(
        integrity.reference_violations(changed, table, db)
    )
    touched = set(set_columns or TABLES[table].columns)
    scoped = db.replace(**{table: changed})
    if table == "avaliacoes" and touched & {"curso_id", "matricula_id"}:
        found = found.unionByName(integrity.check_review_course(scoped))
    if table == "progresso_aulas" and touched & {"aula_id", "tempo_assistido_minutos"}:
        found = found.unionByName(integrity.check_watch_time(scoped))
    return found.join(ids, "id", "left_semi").distinct()


def append_rows(
    db: Tables,
    table: str,
    rows: DataFrame,
    as_of: dt.date | str = "2024-08-31",
    now: dt.datetime | dt.date | str | None = None,
    order_by: Sequence[str] | None = None,
) -> tuple[Tables, DataFrame]:
    """Checked insert: fill defaults, number rows without ids, check, then append.

    Rows without an ``id`` column get new ids after the table's largest id,
    in ``order_by`` order.  Any violation rejects the whole batch
    (:class:`BatchRejected`).  Returns the new dataset and the appended rows.
    """
    existing = db[table]
    if "id" not in rows.columns:
        if not order_by:
            raise ValueError("rows without ids need an order_by to number them")
        start = (existing.agg(F.max("id")).first()[0] or 0) + 1
        rows = assign_ids(rows, list(order_by), start=start)
    new = apply_defaults(rows, table, now or as_of)
    changed = db.replace(**{table: existing.unionByName(new)})
    problems = changed_row_violations(changed, table, new, None, as_of)
    if problems.limit(1).count():
        raise BatchRejected(problems)
    return changed, new


def checked_update(
    db: Tables, table: str, changes: DataFrame, as_of: dt.date | str = "2024-08-31"
) -> tuple[Tables, DataFrame]:
    """Keyed update that re-checks the changed rows and is rejected whole on any violation."""
    changed, updated = update_rows(db, table, changes)
    set_columns = [c for c in changes.columns if c != "id"]
    problems = changed_row_violations(changed, table, updated, set_columns, as_of)
    if problems.limit(1).count():
        raise BatchRejected(problems)
    return changed, updated
