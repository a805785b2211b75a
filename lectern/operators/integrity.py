"""Whole-table integrity audits.

The platform's write-time rules (lengths, required columns, enum labels,
non-blank names, e-mail format, value ranges, row consistency, unique and
foreign keys, and the two lookup rules on reviews and watch time) are
re-expressed as set-at-a-time audits.  Each check returns the violations
as ``(tabela, id, regra)`` rows, one per distinct triple, where ``regra``
is ``'<column>:<rule>'``.  A rule fails only when its predicate is false:
a NULL passes every rule except the required-column rule.

Row-level rules of one table are evaluated in a single scan: each rule
becomes ``when(failed, label)`` in one array, the array is compacted and
exploded, and only violating rows leave the scan.  Key rules are
aggregations (partially aggregated, so a hot key is combined map-side) and
reference rules are anti- or left joins planned by Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date
from lectern.model import COURSE_TABLES, TABLES, TableSpec
from lectern.operators.sizing import FEW, settled
from lectern.session import shared_root
from lectern.sources.tables import Tables

VIOLATION_COLUMNS = ("tabela", "id", "regra")

# Whole-value e-mail format: local part of ASCII letters, digits and . _ % + -,
# '@', a domain of letters, digits, dots and hyphens, a dot, and a top-level
# domain of two or more letters.  \z anchors at the very end, so a trailing
# newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
EMAIL_PATTERN_FULL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

EARLIEST_BIRTH = dt.date(1900, 1, 1)


def _ranges(spec: TableSpec, as_of: dt.date) -> list[tuple[str, Column]]:
    """(column, passes) for the value ranges of one table; boundaries pass."""
    c = F.col
    rules = {
        "alunos": [("data_nascimento", c("data_nascimento").between(F.lit(EARLIEST_BIRTH), F.lit(as_of)))],
        "cursos": [("preco", c("preco") >= 0), ("carga_horaria", c("carga_horaria") > 0)],
        "modulos": [("ordem", c("ordem") >= 1)],
        "aulas": [("ordem", c("ordem") >= 1), ("duracao_minutos", c("duracao_minutos") >= 1)],
        "matriculas": [("valor_pago", c("valor_pago") >= 0)],
        "progresso_aulas": [("tempo_assistido_minutos", c("tempo_assistido_minutos") >= 0)],
        "avaliacoes": [("nota", c("nota").between(1, 5))],
    }
    return rules.get(spec.name, [])


def _consistency(spec: TableSpec) -> list[tuple[str, Column]]:
    """(label, failed) for the rules tying two columns of one row."""
    c = F.col
    if spec.name == "matriculas":
        return [("data_conclusao:ordem", c("data_conclusao") < c("data_matricula"))]
    if spec.name == "progresso_aulas":
        return [
            (
                "concluida:data",
                (c("concluida") & c("data_conclusao").isNull()) | (~c("concluida") & c("data_conclusao").isNotNull()),
            )
        ]
    return []


ROW_FAMILIES = ("types", "not_null", "enums", "non_blank", "email", "ranges", "consistency")


def row_rules(spec: TableSpec, families: tuple[str, ...], as_of: dt.date) -> list[tuple[str, Column]]:
    """(label, failed) for the chosen families of row-level rules of one table."""
    rules: list[tuple[str, Column]] = []
    if "types" in families:
        rules += [(f"{k}:tamanho", F.length(k) > n) for k, n in spec.max_length.items()]
    if "not_null" in families:
        rules += [(f"{k}:nulo", F.col(k).isNull()) for k in spec.required]
    if "enums" in families:
        rules += [(f"{k}:enum", ~F.col(k).isin(*labels)) for k, labels in spec.enums.items()]
    if "non_blank" in families:
        rules += [(f"{k}:vazio", F.btrim(F.col(k), F.lit(" ")) == "") for k in spec.non_blank]
    if "email" in families:
        rules += [("email:formato", ~F.col(k).rlike(EMAIL_PATTERN)) for k in spec.emails]
    if "ranges" in families:
        rules += [(f"{k}:faixa", ~passes) for k, passes in _ranges(spec, as_of)]
    if "consistency" in families:
        rules += _consistency(spec)
    return rules


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _scan(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    labels = F.array_compact(F.array(*[F.when(failed, F.lit(label)) for label, failed in rules]))
    return df.select(F.lit(table).alias("tabela"), F.col("id"), F.explode(labels).alias("regra"))


def _row_checks(db: Tables, families: tuple[str, ...], as_of: dt.date | str = "2024-08-31") -> list[DataFrame]:
    day = as_date(as_of)
    parts = []
    for table in COURSE_TABLES:
        rules = row_rules(TABLES[table], families, day)
        if rules:
            parts.append(_scan(db[table], table, rules))
    return parts


def _distinct(parts: list[DataFrame]) -> DataFrame:
    return _union(parts).distinct()


def check_types(db: Tables) -> DataFrame:
    """Text longer than its declared limit (code points; exactly the limit passes)."""
    return _distinct(_row_checks(db, ("types",)))


def check_not_null(db: Tables) -> DataFrame:
    """Required columns holding NULL; empty strings are not NULL."""
    return _distinct(_row_checks(db, ("not_null",)))


def check_enums(db: Tables) -> DataFrame:
    """Level, lesson type and status outside their labels (exact comparison)."""
    return _distinct(_row_checks(db, ("enums",)))


def check_non_blank(db: Tables) -> DataFrame:
    """Names and titles that are empty after trimming U+0020 spaces only."""
    return _distinct(_row_checks(db, ("non_blank",)))


def check_email_format(db: Tables) -> DataFrame:
    """Student and instructor e-mails that break the whole-value format."""
    return _distinct(_row_checks(db, ("email",)))


def check_ranges(db: Tables, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Dates, prices, amounts, hours, positions, durations and ratings out of range."""
    return _distinct(_row_checks(db, ("ranges",), as_of))


def check_row_consistency(db: Tables) -> DataFrame:
    """Completion before enrollment; completion flag disagreeing with its time."""
    return _distinct(_row_checks(db, ("consistency",)))


# ---------------------------------------------------------------- keys


def _shared_key(
    df: DataFrame, table: str, key: list[Column], label: str, kept: Callable[[DataFrame], DataFrame] = lambda shared: shared
) -> DataFrame:
    """Every id whose key value is also held by another id (NULL keys skipped); ``kept`` may store the shared values."""
    names = [f"_k{i}" for i in range(len(key))]
    held = df.select(*[k.alias(n) for k, n in zip(key, names)], "id").where(
        reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in [*names, "id"]])
    )
    # One grouping finds the few shared keys; only their rows are then looked up.
    shared = held.groupBy(*names).agg(F.min("id").alias("_a"), F.max("id").alias("_b")).where("_a <> _b").select(*names)
    return held.join(kept(shared), names, "left_semi").select(
        F.lit(table).alias("tabela"), "id", F.lit(label).alias("regra")
    ).distinct()


def _repeated_ids(df: DataFrame, table: str) -> DataFrame:
    return (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .where(F.col("count") > 1)
        .select(F.lit(table).alias("tabela"), "id", F.lit("id:unico").alias("regra"))
    )


def _key_parts(db: Tables) -> list[DataFrame]:
    parts = []
    for table in COURSE_TABLES:
        spec = TABLES[table]
        parts.append(_repeated_ids(db[table], table))
        for key in spec.unique_keys:
            parts.append(_shared_key(db[table], table, [F.col(k) for k in key], "+".join(key) + ":unico"))
    return parts


def check_unique_keys(db: Tables) -> DataFrame:
    """Repeated primary keys (copies included) and key values shared by distinct ids."""
    return _distinct(_key_parts(db))


def _email_parts(db: Tables) -> list[DataFrame]:
    return [
        _shared_key(db[t], t, [F.lower(F.col(k))], f"{k}:unico")
        for t in COURSE_TABLES
        for k in TABLES[t].emails
    ]


def check_unique_email(db: Tables) -> DataFrame:
    """E-mails shared by distinct ids after lower-casing, within each table."""
    return _distinct(_email_parts(db))


# ---------------------------------------------------------------- references


def _fk_parts(
    db: Tables, skip: tuple[tuple[str, str], ...] = (), tables: tuple[str, ...] = COURSE_TABLES
) -> list[DataFrame]:
    parts = []
    for table in tables:
        for column, parent in TABLES[table].parents:
            if (table, column) in skip:
                continue
            child = db[table].select("id", column).where(F.col(column).isNotNull())
            known = db[parent].select(F.col("id").alias(column))
            parts.append(
                child.join(known, column, "left_anti").select(
                    F.lit(table).alias("tabela"), "id", F.lit(f"{column}:fk").alias("regra")
                )
            )
    return parts


def check_foreign_keys(db: Tables) -> DataFrame:
    """Non-null references with no row of that id in the parent table."""
    return _distinct(_fk_parts(db))


def _review_lookup(db: Tables) -> DataFrame:
    """Each review with its enrollment's course (NULL when the enrollment is missing)."""
    owners = db.matriculas.select(
        F.col("id").alias("matricula_id"), F.col("curso_id").alias("curso_matricula"), F.lit(True).alias("_found")
    ).distinct()
    return db.avaliacoes.select("id", "matricula_id", "curso_id").join(owners, "matricula_id", "left")


def _review_labels(looked_up: DataFrame, with_fk: bool) -> DataFrame:
    found = F.col("_found").isNotNull()
    labels = [
        F.when(~found, F.lit("matricula_id:inexistente")),
        F.when(found & (F.col("curso_id") != F.col("curso_matricula")), F.lit("curso_id:diverge")),
    ]
    if with_fk:
        labels.append(F.when(~found & F.col("matricula_id").isNotNull(), F.lit("matricula_id:fk")))
    return looked_up.select(
        F.lit("avaliacoes").alias("tabela"), "id", F.explode(F.array_compact(F.array(*labels))).alias("regra")
    )


def check_review_course(db: Tables) -> DataFrame:
    """Reviews whose enrollment is missing, or belongs to another course."""
    return _review_labels(_review_lookup(db), with_fk=False).distinct()


def _watch_lookup(db: Tables) -> DataFrame:
    lessons = db.aulas.select(F.col("id").alias("aula_id"), "duracao_minutos", F.lit(True).alias("_found"))
    return db.progresso_aulas.select("id", "aula_id", "tempo_assistido_minutos").join(lessons, "aula_id", "left")


def _watch_labels(looked_up: DataFrame, with_fk: bool) -> DataFrame:
    found = F.col("_found").isNotNull()
    labels = [
        F.when(~found, F.lit("aula_id:inexistente")),
        F.when(found & (F.col("tempo_assistido_minutos") > F.col("duracao_minutos")), F.lit("tempo_assistido_minutos:excede")),
    ]
    if with_fk:
        labels.append(F.when(~found & F.col("aula_id").isNotNull(), F.lit("aula_id:fk")))
    return looked_up.select(
        F.lit("progresso_aulas").alias("tabela"), "id", F.explode(F.array_compact(F.array(*labels))).alias("regra")
    )


def check_watch_time(db: Tables) -> DataFrame:
    """Progress on a missing lesson, or longer than the lesson (equal passes)."""
    return _watch_labels(_watch_lookup(db), with_fk=False).distinct()


# ---------------------------------------------------------------- everything


def validate_all(db: Tables, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Every violation of every rule over the nine tables, one row per (tabela, id, regra).

    Row rules take one scan per table.  The review and watch-time lookups
    also produce the foreign-key violations of the same columns, so the two
    largest child tables are joined to those parents only once.
    """
    parts = _row_checks(db, ROW_FAMILIES, as_of)
    parts += _key_parts(db)
    parts += _email_parts(db)
    parts += _fk_parts(db, skip=(("avaliacoes", "matricula_id"), ("progresso_aulas", "aula_id")))
    parts.append(_review_labels(_review_lookup(db), with_fk=True))
    parts.append(_watch_labels(_watch_lookup(db), with_fk=True))
    return _distinct(parts)


CHECKS = {
    "check_types": check_types,
    "check_not_null": check_not_null,
    "check_enums": check_enums,
    "check_non_blank": check_non_blank,
    "check_email_format": check_email_format,
    "check_ranges": check_ranges,
    "check_row_consistency": check_row_consistency,
    "check_unique_keys": check_unique_keys,
    "check_unique_email": check_unique_email,
    "check_foreign_keys": check_foreign_keys,
    "check_review_course": check_review_course,
    "check_watch_time": check_watch_time,
}

# ---------------------------------------------------------------- DuckDB statements
#
# The same rules written as plain SQL over the raw tables, one SELECT per
# table and rule, built from the table model above.


def _sql_row_rules(spec: TableSpec, family: str) -> list[tuple[str, str]]:
    t = spec.name
    if family == "types":
        return [(f"{k}:tamanho", f"length({k}) > {n}") for k, n in spec.max_length.items()]
    if family == "not_null":
        return [(f"{k}:nulo", f"{k} IS NULL") for k in spec.required]
    if family == "enums":
        return [
            (f"{k}:enum", f"{k} NOT IN ({', '.join(repr(v) for v in labels)})") for k, labels in spec.enums.items()
        ]
    if family == "non_blank":
        return [(f"{k}:vazio", f"trim({k}, ' ') = ''") for k in spec.non_blank]
    if family == "email":
        return [("email:formato", f"NOT regexp_full_match({k}, '{EMAIL_PATTERN_FULL}')") for k in spec.emails]
    if family == "ranges":
        ranges = {
            "alunos": [("data_nascimento", "data_nascimento BETWEEN DATE '1900-01-01' AND DATE '2024-08-31'")],
            "cursos": [("preco", "preco >= 0"), ("carga_horaria", "carga_horaria > 0")],
            "modulos": [("ordem", "ordem >= 1")],
            "aulas": [("ordem", "ordem >= 1"), ("duracao_minutos", "duracao_minutos >= 1")],
            "matriculas": [("valor_pago", "valor_pago >= 0")],
            "progresso_aulas": [("tempo_assistido_minutos", "tempo_assistido_minutos >= 0")],
            "avaliacoes": [("nota", "nota BETWEEN 1 AND 5")],
        }
        return [(f"{k}:faixa", f"NOT ({cond})") for k, cond in ranges.get(t, [])]
    if family == "consistency":
        return {
            "matriculas": [("data_conclusao:ordem", "data_conclusao < data_matricula")],
            "progresso_aulas": [
                (
                    "concluida:data",
                    "(concluida AND data_conclusao IS NULL) OR (NOT concluida AND data_conclusao IS NOT NULL)",
                )
            ],
        }.get(t, [])
    raise ValueError(family)


def _sql_union(selects: list[str]) -> str:
    return "SELECT DISTINCT tabela, id, regra FROM (\n" + "\nUNION ALL\n".join(selects) + "\n) v"


def _sql_family(family: str) -> list[str]:
    return [
        f"SELECT '{t}' AS tabela, id, '{label}' AS regra FROM {t} WHERE {cond}"
        for t in COURSE_TABLES
        for label, cond in _sql_row_rules(TABLES[t], family)
    ]


def _sql_shared(t: str, key: list[str], label: str) -> str:
    cols = ", ".join(f"{k} AS k{i}" for i, k in enumerate(key))
    names = ", ".join(f"k{i}" for i in range(len(key)))
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (
        f"SELECT '{t}' AS tabela, p.id, '{label}' AS regra FROM "
        f"(SELECT DISTINCT {cols}, id FROM {t} WHERE {not_null} AND id IS NOT NULL) p "
        f"JOIN (SELECT {names} FROM (SELECT DISTINCT {cols}, id FROM {t} WHERE {not_null} AND id IS NOT NULL) q "
        f"GROUP BY {names} HAVING count(*) > 1) d USING ({names})"
    )


def _sql_keys() -> list[str]:
    out = []
    for t in COURSE_TABLES:
        out.append(
            f"SELECT '{t}' AS tabela, id, 'id:unico' AS regra FROM {t} WHERE id IS NOT NULL "
            "GROUP BY id HAVING count(*) > 1"
        )
        for key in TABLES[t].unique_keys:
            out.append(_sql_shared(t, list(key), "+".join(key) + ":unico"))
    return out


def _sql_emails() -> list[str]:
    return [_sql_shared(t, [f"lower({k})"], f"{k}:unico") for t in COURSE_TABLES for k in TABLES[t].emails]


def _sql_fks() -> list[str]:
    return [
        f"SELECT '{t}' AS tabela, c.id, '{k}:fk' AS regra FROM {t} c WHERE c.{k} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {p} x WHERE x.id = c.{k})"
        for t in COURSE_TABLES
        for k, p in TABLES[t].parents
    ]


_SQL_REVIEW = [
    "SELECT 'avaliacoes' AS tabela, r.id, 'matricula_id:inexistente' AS regra FROM avaliacoes r "
    "WHERE NOT EXISTS (SELECT 1 FROM matriculas m WHERE m.id = r.matricula_id)",
    "SELECT 'avaliacoes' AS tabela, r.id, 'curso_id:diverge' AS regra FROM avaliacoes r "
    "JOIN matriculas m ON m.id = r.matricula_id WHERE m.curso_id <> r.curso_id",
]
_SQL_WATCH = [
    "SELECT 'progresso_aulas' AS tabela, p.id, 'aula_id:inexistente' AS regra FROM progresso_aulas p "
    "WHERE NOT EXISTS (SELECT 1 FROM aulas a WHERE a.id = p.aula_id)",
    "SELECT 'progresso_aulas' AS tabela, p.id, 'tempo_assistido_minutos:excede' AS regra FROM progresso_aulas p "
    "JOIN aulas a ON a.id = p.aula_id WHERE p.tempo_assistido_minutos > a.duracao_minutos",
]

CHECK_TYPES_SQL = _sql_union(_sql_family("types"))
CHECK_NOT_NULL_SQL = _sql_union(_sql_family("not_null"))
CHECK_ENUMS_SQL = _sql_union(_sql_family("enums"))
CHECK_NON_BLANK_SQL = _sql_union(_sql_family("non_blank"))
CHECK_EMAIL_FORMAT_SQL = _sql_union(_sql_family("email"))
CHECK_RANGES_SQL = _sql_union(_sql_family("ranges"))
CHECK_ROW_CONSISTENCY_SQL = _sql_union(_sql_family("consistency"))
CHECK_UNIQUE_KEYS_SQL = _sql_union(_sql_keys())
CHECK_UNIQUE_EMAIL_SQL = _sql_union(_sql_emails())
CHECK_FOREIGN_KEYS_SQL = _sql_union(_sql_fks())
CHECK_REVIEW_COURSE_SQL = _sql_union(_SQL_REVIEW)
CHECK_WATCH_TIME_SQL = _sql_union(_SQL_WATCH)
VALIDATE_ALL_SQL = _sql_union(
    [s for f in ROW_FAMILIES for s in _sql_family(f)] + _sql_keys() + _sql_emails() + _sql_fks() + _SQL_REVIEW + _SQL_WATCH
)


# ---------------------------------------------------------------- checks of one changed table


def table_violations(df: DataFrame, table: str, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Every single-table rule of ``table`` applied to ``df``: row rules, repeated ids,
    unique keys and e-mail uniqueness.  Used to re-check a table version before it is written."""
    spec = TABLES[table]
    parts = [_scan(df, table, row_rules(spec, ROW_FAMILIES, as_date(as_of))), _repeated_ids(df, table)]
    parts += [_shared_key(df, table, [F.col(k) for k in key], "+".join(key) + ":unico") for key in spec.unique_keys]
    parts += [_shared_key(df, table, [F.lower(F.col(k))], f"{k}:unico") for k in spec.emails]
    return _distinct(parts)


def reference_violations(df: DataFrame, table: str, db: Tables) -> DataFrame:
    """Foreign-key violations of ``df`` (a version of ``table``) against the parents in ``db``."""
    parts = _fk_parts(db.replace(**{table: df}), tables=(table,))
    if not parts:
        return df.sparkSession.createDataFrame([], "tabela string, id bigint, regra string")
    return _distinct(parts)


def batch_violations(table_df: DataFrame, table: str, batch: DataFrame, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Single-table rule violations of the ``batch`` rows inside the table version ``table_df``.

    Row rules run on the batch only.  For a small batch, key rules look only at table rows that
    share an id or a key value with it.  For a large one they group the whole table by each key,
    which takes less memory than joining the two.
    """
    spec = TABLES[table]
    ids = batch.select("id").distinct()

    def near(*keys: Column) -> DataFrame:
        names = [f"_perto{i}" for i in range(len(keys))]
        shared_root(batch.sparkSession)
        held = batch.select(*[k.alias(n) for k, n in zip(keys, names)]).distinct().checkpoint()
        if held.count() > FEW:
            return table_df
        return table_df.select("*", *[k.alias(n) for k, n in zip(keys, names)]).join(F.broadcast(held), names, "left_semi").drop(*names)

    parts = [_scan(batch, table, row_rules(spec, ROW_FAMILIES, as_date(as_of))), _repeated_ids(near(F.col("id")), table)]
    keys = {"+".join(key): [F.col(k) for k in key] for key in spec.unique_keys} | {k: [F.lower(k)] for k in spec.emails}
    parts += [_shared_key(near(*key), table, key, f"{label}:unico", settled) for label, key in keys.items()]
    return _distinct(parts).join(ids, "id", "left_semi")
