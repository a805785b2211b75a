"""Jobs that bring the platform's tables up to date: imports, checked loads, change and deletion feeds, the nightly run.

Like the jobs in :mod:`lectern.plans.jobs`, each takes the session, the folder of the current tables
and optionally an output folder, writes only new folders, and returns a result read back from them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.texts import value_from_text
from lectern.model import COURSE_TABLES, TABLES, load_levels
from lectern.operators import insights, integrity, intake, lifecycle
from lectern.operators.loading import ORDER, UNREAD, contest_keys, in_id_order, with_broken_rules
from lectern.operators.sizing import settled
from lectern.plans import jobs
from lectern.plans.reports import REPORT_DATE
from lectern.session import job_folder
from lectern.sources import parts
from lectern.sources.csv_lines import field, file_lines
from lectern.sources.storage import write_counted, write_manifest, write_table
from lectern.sources.tables import Tables, read_table, table_path

# ---------------------------------------------------------------- rows inserted one at a time


def insert_rows(
    spark: SparkSession, rows: Mapping[str, DataFrame], folder: str, as_of: dt.date = REPORT_DATE, parallel: int = 4
) -> DataFrame:
    """Write the rows that can be loaded as the dataset ``<folder>/dados``; returns the others.

    ``rows`` has the nine tables with ``_ordem`` (see :mod:`lectern.operators.loading`).  Refused rows
    are written to ``<folder>/recusadas``: tabela, _ordem, id and regras.
    """
    data, refused = f"{folder}/dados", f"{folder}/recusadas"
    loaded: dict[str, DataFrame] = {}

    def load(table: str) -> tuple[str, int]:
        own = f"{refused}/tabela={table}"
        judged = with_broken_rules(rows[table], table, loaded, as_of)
        judged.where(F.size("regras") > 0).select(ORDER, "id", "regras").distinct().write.parquet(f"{own}/causa=regra")
        single, several, late = contest_keys(judged.where(F.size("regras") == 0), table)
        late.write.parquet(f"{own}/causa=repetida")
        late = spark.read.parquet(f"{own}/causa=repetida")
        kept = single.unionByName(several.join(late, ORDER, "left_anti").select(*TABLES[table].columns))
        return table, write_counted(kept, data, table)

    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for level in load_levels():  # the tables of a level don't refer to each other
            counts |= dict(pool.map(load, level))
            loaded |= {t: read_table(spark, data, t) for t in level}
    write_manifest(spark, {t: counts[t] for t in COURSE_TABLES}, data)
    return spark.read.parquet(refused)


def load_valid_rows(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Load every row that can be loaded; returns the refused ones with the rules they break.

    The result is that of inserting the rows one at a time, parents first and in id order,
    going on after a refused row.  The loaded rows form a dataset without any violation.
    """
    return _load_valid(spark, Tables.read(spark, root), out or job_folder(spark, "load_valid_rows"), as_of)


def _load_valid(spark: SparkSession, db: Mapping[str, DataFrame], folder: str, as_of: dt.date) -> DataFrame:
    return insert_rows(spark, {t: in_id_order(db[t]) for t in COURSE_TABLES}, folder, as_of).select("tabela", "id", "regras")


# ---------------------------------------------------------------- CSV files


def load_csv_tables(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Load the nine tables from CSV files with headers; returns the refused lines with the rules they break.

    A file belongs to the table whose columns its header lists, in any order.  Lines are inserted one
    at a time in id order, as in ``load_valid_rows``; values not written as their type break the rule
    ``<column>:tipo``.
    """
    folder = out or job_folder(spark, "load_csv_tables")
    lines = file_lines(read_table(spark, root, "linhas_carga"))
    table = columns = F.lit(None)
    for name, spec in TABLES.items():
        listed = F.array_sort("cabecalho") == F.array(*map(F.lit, sorted(spec.columns)))
        table, columns = F.when(listed, F.lit(name)).otherwise(table), F.when(listed, F.array(*map(F.lit, spec.columns))).otherwise(columns)
    values = F.transform(columns, lambda c: F.nullif(field(c), F.lit("")))
    lines.select("id", table.alias("tabela"), F.when(F.col("campos").isNotNull(), values).alias("valores")).write.partitionBy("tabela").parquet(
        f"{folder}/linhas")
    read = spark.read.schema("id bigint, valores array<string>, tabela string").parquet(f"{folder}/linhas")
    typed = {}
    for name, spec in TABLES.items():
        texts = [F.get("valores", i) for i in range(len(spec.columns))]
        read_values = [value_from_text(text, f.dataType) for text, f in zip(texts, spec.schema)]
        unread = F.array_compact(F.array(*[F.when(text.isNotNull() & value.isNull(), F.lit(c)) for text, value, c in zip(texts, read_values, spec.columns)]))
        typed[name] = read.where((F.col("tabela") == name) & F.col("valores").isNotNull()).select(
            F.col("id").alias(ORDER), *[v.alias(c) for v, c in zip(read_values, spec.columns)], unread.alias(UNREAD))
    refused = insert_rows(spark, typed, folder, as_of).select(F.col(ORDER).alias("id"), "tabela", "regras")
    unreadable = F.when(F.col("tabela").isNull(), F.lit("arquivo:cabecalho")).otherwise(F.lit("linha:campos"))
    unfit = read.where(F.col("tabela").isNull() | F.col("valores").isNull()).select("id", "tabela", F.array(unreadable).alias("regras"))
    write_table(refused.unionByName(unfit), folder, "linhas_recusadas")
    return spark.read.parquet(table_path(folder, "linhas_recusadas"))


def import_signup_files(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Import uploaded sign-up files, all files of a day as one batch; returns every line with the rules it breaks.

    Refused lines go to ``quarentena``.  The accepted lines of a day become new students as a whole,
    or not at all if one of them breaks a rule of the table by then; only they are written, and the
    student table's manifest (``<out>/alunos``) names them beside the folder of the old students.
    """
    folder = out or job_folder(spark, "import_signup_files")
    alunos = read_table(spark, root, "alunos")
    write_table(intake.screen_signup_files(file_lines(read_table(spark, root, "linhas_cadastro")), alunos, as_of), folder, "triagem")
    screened = spark.read.parquet(table_path(folder, "triagem"))
    write_table(screened.where(~F.col("aceita")), folder, "quarentena")
    next_id = (alunos.agg(F.max("id")).first()[0] or 0) + 1
    accepted = screened.where("aceita").withColumnRenamed("id", "linha")
    new = intake.typed_students(accepted, as_of, next_id, order=("lote", "linha"))
    new.write.partitionBy("lote").parquet(f"{folder}/novos")
    added = spark.read.schema("lote date, " + _ddl("alunos")).parquet(f"{folder}/novos")
    students = alunos.unionByName(added.drop("lote"))
    wrong = integrity.batch_violations(students, "alunos", added.drop("lote"), as_of).select("id").distinct()
    refused = {r.lote for r in added.join(wrong, "id", "left_semi").select("lote").distinct().collect()}  # days
    days = [r.lote for r in added.select("lote").distinct().collect() if r.lote not in refused]
    parts.commit(spark, f"{folder}/alunos", [table_path(root, "alunos"), *[f"{folder}/novos/lote={day}" for day in days]])
    return screened.select("id", "lote", "nome", "email", "aceita", "regras")


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].schema)


# ---------------------------------------------------------------- change and deletion feeds


def sync_enrollments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the change feed and the deletion feed to the enrollments; returns what became of each.

    Writes the new enrollment, progress and review tables, and the rule violations of changed and
    inserted enrollments (``violacoes``), whose values are applied as given.
    """
    return _sync(spark, Tables.read(spark, root), root, out or job_folder(spark, "sync_enrollments"))


def _sync(spark: SparkSession, db: Tables, feeds: str, folder: str) -> DataFrame:
    synced = lifecycle.synced_enrollments(db.matriculas, *[read_table(spark, feeds, t) for t in ("mudancas_matricula", "exclusoes_matricula")])
    write_table(synced, folder, "situacao")
    synced = spark.read.parquet(table_path(folder, "situacao"))
    write_table(lifecycle.remaining_enrollments(synced), folder, "matriculas")
    gone = settled(synced.where("acao = 'excluida'").select(F.col("id").alias("matricula_id")))
    for table in ("progresso_aulas", "avaliacoes"):
        write_table(db[table].join(gone, "matricula_id", "left_anti").select(*TABLES[table].columns), folder, table)
    table = read_table(spark, folder, "matriculas")
    changed = table.join(synced.where("acao in ('alterada', 'inserida')").select("id"), "id", "left_semi")
    write_table(integrity.batch_violations(table, "matriculas", changed).unionByName(
        integrity.reference_violations(changed, "matriculas", db)), folder, "violacoes")
    counts = lifecycle.removed_dependants(gone, db.progresso_aulas, db.avaliacoes)
    removed = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("progresso_removido", "avaliacoes_removidas")]
    report = synced.where("existia or acao <> 'excluida'").join(counts, "id", "left")
    write_table(report.select("id", "acao", "curso_id", "status", "valor_pago", *removed), folder, "resumo")
    return spark.read.parquet(table_path(folder, "resumo"))


# ---------------------------------------------------------------- nightly run


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Corrections, enrollment changes and deletions, then a load of what is valid, then all reports.

    The new dataset version is ``<out>/carga/dados``; the old one stays as it is.  Refused correction
    batches and refused rows are written beside it with their labels, the reports to
    ``<out>/relatorios``.  Returns the course health report of the new version.
    """
    folder = out or job_folder(spark, "nightly_refresh")
    db = Tables.read(spark, root)
    jobs.apply_progress_corrections(spark, root, f"{folder}/correcoes")
    corrected = db.replace(progresso_aulas=read_table(spark, f"{folder}/correcoes", "progresso_aulas"))
    _sync(spark, corrected, root, f"{folder}/sincronia")
    synced = {t: read_table(spark, f"{folder}/sincronia", t) for t in ("matriculas", "progresso_aulas", "avaliacoes")}
    _load_valid(spark, db.replace(**synced), f"{folder}/carga", as_of)
    version = f"{folder}/carga/dados"
    jobs.reporting_batch(spark, version, f"{folder}/relatorios", copies=False)
    write_table(insights.course_health(Tables.read(spark, version).with_unique(**{t: read_table(spark, version, t) for t in ("matriculas", "progresso_aulas")})), folder, "saude_dos_cursos")
    return spark.read.parquet(table_path(folder, "saude_dos_cursos"))
