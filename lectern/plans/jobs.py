"""Jobs that write: loads, quarantine, the nightly report batch, sign-up
intake, the change-feed upsert, review backfill and cascading deletes.

Each job takes the session, the folder holding the current tables and,
optionally, an output folder; without one it writes under a new folder in
the cluster's shared working area (:func:`lectern.session.job_folder`).
Outputs always go to a new folder, so the dataset being read is never
overwritten.  Each job returns its result read back from what it wrote,
which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.model import COURSE_TABLES
from lectern.operators import changes, corrections, course_pages, generate, integrity, intake, maintain
from lectern.operators import reports as report_ops
from lectern.operators.reports import REPORTS
from lectern.plans import reports as standard_reports
from lectern.plans.reports import REPORT_DATE
from lectern.session import job_folder
from lectern.sources import parts
from lectern.sources.storage import dataset_is_complete, write_counted, write_dataset, write_table
from lectern.sources.tables import Tables, read_table, table_path

# Courses created before this instant are candidates for retirement, and
# cancelled enrollments that started before this date are purged.
RETIREMENT_INSTANT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
PURGE_BEFORE = dt.date(2023, 1, 1)


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else job_folder(spark, job)


def _summary(spark: SparkSession, rows: list[tuple], schema: str, folder: str, name: str) -> DataFrame:
    write_table(spark.createDataFrame(rows, schema).coalesce(1), folder, name)
    return spark.read.parquet(table_path(folder, name))


def _counts_by_table(df: DataFrame) -> dict[str, int]:
    return {r["tabela"]: int(r["n"]) for r in df.groupBy("tabela").agg(F.count("*").alias("n")).collect()}


# ---------------------------------------------------------------- load and quarantine


def load_dataset(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: dt.date = REPORT_DATE,
    base: str | None = None,
) -> DataFrame:
    """All-or-nothing load of the nine tables with a row-count report.

    Reads every table with its declared schema, runs the full validation
    before writing anything, and writes all nine tables (plus a manifest)
    into a new folder only when there is no violation.  With ``base`` (a
    complete dataset folder) the new rows are added to it and the union is
    validated and written; without, the load replaces everything.  Returns
    (tabela, linhas, violacoes, gravada) for the nine tables, ``linhas``
    counting the rows read from ``root``.
    """
    folder = _folder(spark, "load_dataset", out)
    incoming = Tables.read(spark, root)
    read_counts = _counts_by_table(
        reduce(DataFrame.unionByName, [incoming[t].select(F.lit(t).alias("tabela")) for t in COURSE_TABLES])
    )
    if base is None:
        db = incoming
    else:
        if not dataset_is_complete(spark, base):
            raise ValueError(f"{base} is not a complete dataset (no manifest)")
        db = Tables({t: read_table(spark, base, t).unionByName(incoming[t]) for t in COURSE_TABLES})
    violations = _counts_by_table(integrity.validate_all(db, as_of))
    ok = sum(violations.values()) == 0
    if ok:
        write_dataset(spark, {t: db[t] for t in COURSE_TABLES}, f"{folder}/dados")
    rows = [(t, read_counts.get(t, 0), violations.get(t, 0), ok) for t in COURSE_TABLES]
    return _summary(spark, rows, "tabela string, linhas bigint, violacoes bigint, gravada boolean", folder, "resumo")


def quarantine_invalid_rows(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE, parallel: int = 4
) -> DataFrame:
    """Split each table into valid rows and quarantined rows with their rule labels.

    A row is quarantined when its (tabela, id) has any violation, judged on
    the original tables.  Valid rows are written one copy per id as clean
    tables; quarantined rows are written with the sorted list of their rules.
    The violation list is written once and read back, and the nine tables
    are split from ``parallel`` threads.  Returns (tabela, validas,
    quarentena), counting distinct ids.
    """
    folder = _folder(spark, "quarantine_invalid_rows", out)
    db = Tables.read(spark, root)
    write_table(integrity.validate_all(db, as_of), folder, "violacoes")
    labels = (
        spark.read.parquet(table_path(folder, "violacoes"))
        .where(F.col("id").isNotNull())
        .groupBy("tabela", "id")
        .agg(F.sort_array(F.collect_set("regra")).alias("regras"))
    )
    quarantined = _counts_by_table(labels)

    def split(t: str) -> tuple[str, int, int]:
        bad = labels.where(F.col("tabela") == t).select("id", "regras")
        clean = db[t].where(F.col("id").isNotNull()).join(bad, "id", "left_anti").distinct()
        valid = write_counted(clean, f"{folder}/validas", t)
        write_table(db[t].join(bad, "id").distinct(), f"{folder}/quarentena", t)
        return t, valid, quarantined.get(t, 0)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(split, COURSE_TABLES))
    return _summary(spark, rows, "tabela string, validas bigint, quarentena bigint", folder, "resumo")


# ---------------------------------------------------------------- nightly reports


def reporting_batch(spark: SparkSession, root: str, out: str | None = None, parallel: int = 4, copies: bool = True) -> DataFrame:
    """Run the eighteen standard reports, write each as a table, and summarize row counts.

    Enrollments and progress are reduced to one row per id once and written
    to the batch folder; every report then reads those tables, marked as
    unique, so none repeats the de-duplication shuffle.  Reports are
    submitted from ``parallel`` threads so independent jobs share the
    cluster, and row counts are measured while each report is written.  Tables known to hold no
    copies (``copies`` false) are read where they are.
    """
    folder = _folder(spark, "reporting_batch", out)
    raw = Tables.read(spark, root)
    staged = {}
    for t in ("matriculas", "progresso_aulas"):
        if copies:
            write_table(raw[t].distinct(), f"{folder}/_base", t)
        staged[t] = read_table(spark, f"{folder}/_base" if copies else root, t)
    db = raw.with_unique(**staged)

    def run(name: str) -> tuple[str, int]:
        return name, write_counted(standard_reports.standard_report(name, db), folder, name)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run, REPORTS))
    return _summary(spark, rows, "relatorio string, linhas bigint", folder, "resumo")


# ---------------------------------------------------------------- student sign-ups


def import_students_csv(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Screen a raw sign-up file line by line; write rejected and accepted lines apart.

    The file is read as text columns.  Returns (linha, aceita, regras).
    """
    folder = _folder(spark, "import_students_csv", out)
    raw = read_table(spark, root, "importacao_alunos")
    write_table(intake.screen_student_signups(raw, read_table(spark, root, "alunos"), as_of), folder, "triagem")
    screened = spark.read.parquet(table_path(folder, "triagem"))
    write_table(raw.join(screened.where(~F.col("aceita")), "linha"), folder, "rejeitadas")
    write_table(raw.join(screened.where("aceita").select("linha"), "linha", "left_semi"), folder, "aceitas")
    return screened


def append_students_checked(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Import the sign-up file and append its accepted lines to the students as one checked batch.

    New ids continue after the largest existing id, in line order, without
    gaps.  The batch is re-checked together with the existing students
    (row rules, unique ids and e-mails); any violation of a new row rejects
    the whole batch.  Only the new rows are written; the student
    table's new version (``<out>/alunos``, see :mod:`lectern.sources.parts`) names them
    beside the old ones.
    """
    folder = _folder(spark, "append_students_checked", out)
    alunos = read_table(spark, root, "alunos")
    import_students_csv(spark, root, f"{folder}/importacao")
    accepted = spark.read.parquet(table_path(f"{folder}/importacao", "aceitas"))
    next_id = (alunos.agg(F.max("id")).first()[0] or 0) + 1
    write_table(intake.typed_students(accepted, as_of, next_id), folder, "novos")
    new_rows = spark.read.parquet(table_path(folder, "novos"))
    maintain.append_rows(Tables({"alunos": alunos}, names=["alunos"]), "alunos", new_rows.drop("linha"), as_of)  # raises if any row breaks a rule
    parts.commit(spark, f"{folder}/alunos", [table_path(root, "alunos"), table_path(folder, "novos")])
    return new_rows


# ---------------------------------------------------------------- progress corrections


def apply_progress_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the correction batches that break no rule and write the new progress table.

    The corrections of refused batches are written with their rule labels.
    """
    folder = _folder(spark, "apply_progress_corrections", out)
    db = Tables.read(spark, root)
    write_table(corrections.judge_corrections(db, spark.read.parquet(table_path(root, "correcoes_progresso"))), folder, "correcoes")
    judged = spark.read.parquet(table_path(folder, "correcoes"))
    write_table(judged.where(~F.col("aplicada")).select("lote_id", "progresso_id", "regras"), folder, "lotes_recusados")
    write_table(corrections.apply_corrections(db.progresso_aulas, judged), folder, "progresso_aulas")
    return judged


# ---------------------------------------------------------------- course pages


def course_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON document per course, ready for a web API to serve."""
    folder = _folder(spark, "course_documents", out)
    write_table(course_pages.course_documents(Tables.read(spark, root)), folder, "documentos")
    documents = spark.read.parquet(table_path(folder, "documentos"))
    documents.write.option("ignoreNullFields", False).json(f"{folder}/json")
    return documents


def related_courses(spark: SparkSession, root: str) -> DataFrame:
    """The five courses related most closely to each course."""
    return course_pages.related_courses(Tables.read(spark, root))


def recommended_courses(spark: SparkSession, root: str) -> DataFrame:
    """Up to five courses for each student, judged by the courses they have taken."""
    db = Tables.read(spark, root)
    return course_pages.recommended_courses(db.matriculas, db.cursos, course_pages.related_courses(db))


def course_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the word index of the course catalog.

    Rows are sorted by word over all files, so a lookup skips every block whose range of words
    doesn't hold the one searched.
    """
    folder = _folder(spark, "course_search_index", out)
    order = ["palavra", "curso_id"]
    index = course_pages.course_search_index(Tables.read(spark, root)).repartitionByRange(*order).sortWithinPartitions(*order)
    write_table(index, folder, "palavras")
    return spark.read.parquet(table_path(folder, "palavras"))


# ---------------------------------------------------------------- enrollment changes


def apply_enrollment_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the change feed into the enrollments and write the new table version.

    Changed and inserted rows are re-checked with the enrollment rules (row
    rules, keys, references); their violations go to a side table, while
    the values themselves are applied as given.
    """
    folder = _folder(spark, "apply_enrollment_changes", out)
    db = Tables.read(spark, root)
    feed = read_table(spark, root, "mudancas_matricula")
    write_table(changes.apply_enrollment_changes(db.matriculas, feed), folder, "matriculas")
    table = spark.read.parquet(table_path(folder, "matriculas"))
    touched = feed.select(F.col("matricula_id").alias("id")).distinct()
    changed = table.join(touched, "id", "left_semi")
    side = integrity.batch_violations(table, "matriculas", changed).unionByName(
        integrity.reference_violations(changed, "matriculas", db)
    )
    write_table(side, folder, "violacoes")
    return table


# ---------------------------------------------------------------- reviews


def insert_missing_reviews(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE, seed: int = 1
) -> DataFrame:
    """Add one review for every completed enrollment that has none; write the review table.

    Existing reviews are kept unchanged and new ids start above the largest
    existing one.  Returns the inserted rows.
    """
    folder = _folder(spark, "insert_missing_reviews", out)
    reviews = read_table(spark, root, "avaliacoes")
    next_id = (reviews.agg(F.max("id")).first()[0] or 0) + 1
    added = generate.gen_reviews(read_table(spark, root, "matriculas"), reviews, next_id, seed, as_of)
    write_table(added, folder, "inseridas")
    inserted = spark.read.parquet(table_path(folder, "inseridas"))
    write_table(reviews.unionByName(inserted), folder, "avaliacoes")
    return inserted


# ---------------------------------------------------------------- deletes


def orphan_category_courses(db: Tables) -> DataFrame:
    """Courses whose categoria_id matches no category."""
    return db.cursos.join(db.categorias.select(F.col("id").alias("categoria_id")), "categoria_id", "left_anti").select("id")


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Rows that forbid deleting the courses of unknown categories: (tabela, id, curso_id)."""
    db = Tables.read(spark, root)
    return maintain.delete_blockers(db, "cursos", orphan_category_courses(db))


def _removal_counts(targets: dict[str, DataFrame], tables: tuple[str, ...]) -> list[tuple[str, int]]:
    present = [t for t in tables if t in targets]
    counts = _counts_by_table(
        reduce(DataFrame.unionByName, [targets[t].select(F.lit(t).alias("tabela"), "id") for t in present])
    ) if present else {}
    return [(t, counts.get(t, 0)) for t in tables]


def delete_course_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Retire courses created before 2023 that no enrollment or review names.

    Removes their modules, the lessons of those modules and every progress
    row on those lessons; blockers are checked first and abort the whole
    delete.  Writes the four changed tables; returns (tabela, removidas).
    """
    folder = _folder(spark, "delete_course_cascade", out)
    db = Tables.read(spark, root)
    used = db.matriculas.select(F.col("curso_id").alias("id")).unionByName(
        db.avaliacoes.select(F.col("curso_id").alias("id"))
    )
    old_unused = (
        db.cursos.where(F.col("data_criacao") < F.lit(RETIREMENT_INSTANT))
        .select("id")
        .join(used, "id", "left_anti")
    )
    changed, targets = maintain.delete_cascade(db, "cursos", old_unused)
    tables = ("cursos", "modulos", "aulas", "progresso_aulas")
    counts = _removal_counts(targets, tables)
    write_dataset(spark, {t: changed[t] for t in tables}, f"{folder}/dados")
    return _summary(spark, counts, "tabela string, removidas bigint", folder, "resumo")


def delete_enrollment_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Purge cancelled enrollments that started before 2023, with their progress and reviews.

    Writes the three changed tables; returns (tabela, removidas).
    """
    folder = _folder(spark, "delete_enrollment_cascade", out)
    db = Tables.read(spark, root)
    old = db.matriculas.where(
        (F.col("status") == "cancelada") & (F.col("data_matricula") < F.lit(PURGE_BEFORE))
    ).select("id")
    changed, targets = maintain.delete_cascade(db, "matriculas", old)
    tables = ("matriculas", "progresso_aulas", "avaliacoes")
    counts = _removal_counts(targets, tables)
    write_dataset(spark, {t: changed[t] for t in tables}, f"{folder}/dados")
    return _summary(spark, counts, "tabela string, removidas bigint", folder, "resumo")


# ---------------------------------------------------------------- DuckDB statements

_TABLE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids FROM {t}" for t in COURSE_TABLES
)

LOAD_DATASET_SQL = f"""
WITH v AS ({integrity.VALIDATE_ALL_SQL}),
c AS (SELECT tabela, count(*) AS n FROM v GROUP BY tabela),
t AS ({_TABLE_ROWS_SQL})
SELECT t.tabela, CAST(t.linhas AS BIGINT) AS linhas, CAST(coalesce(c.n, 0) AS BIGINT) AS violacoes,
       coalesce((SELECT sum(n) FROM c), 0) = 0 AS gravada
FROM t LEFT JOIN c ON c.tabela = t.tabela
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH v AS ({integrity.VALIDATE_ALL_SQL}),
q AS (SELECT tabela, count(DISTINCT id) AS n FROM v GROUP BY tabela),
t AS ({_TABLE_ROWS_SQL})
SELECT t.tabela, CAST(t.ids - coalesce(q.n, 0) AS BIGINT) AS validas, CAST(coalesce(q.n, 0) AS BIGINT) AS quarentena
FROM t LEFT JOIN q ON q.tabela = t.tabela
"""


APPLY_ENROLLMENT_CHANGES_SQL = changes.APPLY_ENROLLMENT_CHANGES_SQL
IMPORT_STUDENTS_CSV_SQL = intake.IMPORT_STUDENTS_CSV_SQL
APPEND_STUDENTS_CHECKED_SQL = intake.APPEND_STUDENTS_CHECKED_SQL

DELETE_BLOCKERS_SQL = """
WITH c AS (SELECT id FROM cursos x WHERE NOT EXISTS (SELECT 1 FROM categorias g WHERE g.id = x.categoria_id))
SELECT DISTINCT 'matriculas' AS tabela, m.id, m.curso_id FROM matriculas m JOIN c ON c.id = m.curso_id
UNION ALL
SELECT DISTINCT 'avaliacoes' AS tabela, r.id, r.curso_id FROM avaliacoes r JOIN c ON c.id = r.curso_id
"""

DELETE_COURSE_CASCADE_SQL = """
WITH c AS (SELECT DISTINCT id FROM cursos x
           WHERE data_criacao < TIMESTAMPTZ '2023-01-01 00:00:00+00'
             AND NOT EXISTS (SELECT 1 FROM matriculas m WHERE m.curso_id = x.id)
             AND NOT EXISTS (SELECT 1 FROM avaliacoes r WHERE r.curso_id = x.id)),
mo AS (SELECT DISTINCT id FROM modulos WHERE curso_id IN (SELECT id FROM c)),
a AS (SELECT DISTINCT id FROM aulas WHERE modulo_id IN (SELECT id FROM mo)),
p AS (SELECT DISTINCT id FROM progresso_aulas WHERE aula_id IN (SELECT id FROM a))
SELECT 'cursos' AS tabela, CAST(count(*) AS BIGINT) AS removidas FROM c
UNION ALL SELECT 'modulos', count(*) FROM mo
UNION ALL SELECT 'aulas', count(*) FROM a
UNION ALL SELECT 'progresso_aulas', count(*) FROM p
"""

DELETE_ENROLLMENT_CASCADE_SQL = """
WITH m AS (SELECT DISTINCT id FROM matriculas WHERE status = 'cancelada' AND data_matricula < DATE '2023-01-01'),
p AS (SELECT DISTINCT id FROM progresso_aulas WHERE matricula_id IN (SELECT id FROM m)),
r AS (SELECT DISTINCT id FROM avaliacoes WHERE matricula_id IN (SELECT id FROM m))
SELECT 'matriculas' AS tabela, CAST(count(*) AS BIGINT) AS removidas FROM m
UNION ALL SELECT 'progresso_aulas', count(*) FROM p
UNION ALL SELECT 'avaliacoes', count(*) FROM r
"""
