"""Checked ingest of raw student sign-up files.

A sign-up file arrives as text: ``linha`` (line number), ``nome``,
``email``, ``data_nascimento`` (expected ``yyyy-MM-dd``) and
``data_cadastro`` (expected ``yyyy-MM-dd HH:mm:ss`` in UTC, or NULL).
:func:`screen_student_signups` accepts or rejects every line with the
sorted list of rules it breaks; :func:`accepted_students` turns the
accepted lines into typed student rows with new ids.

Duplicate e-mails (against existing students, or against any earlier line
of the file) are found with one aggregation per e-mail and a join, not a
window, so an address repeated on a large share of the lines is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date, utc_instant
from lectern.functions.texts import date_from_text, time_from_text
from lectern.operators.integrity import EARLIEST_BIRTH, EMAIL_PATTERN, EMAIL_PATTERN_FULL
from lectern.operators.maintain import assign_ids
from lectern.session import shared_root
from lectern.sources.csv_lines import field

NAME_LIMIT = 100


def _parsed_birth() -> F.Column:
    return date_from_text(F.col("data_nascimento"))


def _parsed_signup() -> F.Column:
    return time_from_text(F.col("data_cadastro"))


def signup_rules(as_of: dt.date | str, repeated: F.Column) -> F.Column:
    """The ascending list of rules that a sign-up line breaks.

    nome (nulo, vazio, tamanho), email (nulo for an empty value, then no other e-mail
    rule; formato; unico where ``repeated``), data_nascimento (nulo when empty or blank,
    tipo when not a real yyyy-MM-dd date, faixa outside 1900-01-01..as_of) and
    data_cadastro (tipo when present but not a real yyyy-MM-dd HH:mm:ss).
    """
    email, nome, birth_text, birth = F.col("email"), F.col("nome"), F.col("data_nascimento"), _parsed_birth()
    has_email = email.isNotNull() & (email != "")
    birth_missing = birth_text.isNull() | (F.btrim(birth_text, F.lit(" ")) == "")
    rules = [
        F.when(nome.isNull(), F.lit("nome:nulo")),
        F.when(nome.isNotNull() & (F.btrim(nome, F.lit(" ")) == ""), F.lit("nome:vazio")),
        F.when(F.length(nome) > NAME_LIMIT, F.lit("nome:tamanho")),
        F.when(~has_email, F.lit("email:nulo")),
        F.when(has_email & ~email.rlike(EMAIL_PATTERN), F.lit("email:formato")),
        F.when(has_email & repeated, F.lit("email:unico")),
        F.when(birth_missing, F.lit("data_nascimento:nulo")),
        F.when(~birth_missing & birth.isNull(), F.lit("data_nascimento:tipo")),
        F.when(~birth.between(F.lit(EARLIEST_BIRTH), F.lit(as_date(as_of))), F.lit("data_nascimento:faixa")),
        F.when(F.col("data_cadastro").isNotNull() & _parsed_signup().isNull(), F.lit("data_cadastro:tipo")),
    ]
    return F.array_sort(F.array_compact(F.array(*rules)))


def screen_student_signups(raw: DataFrame, alunos: DataFrame, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """(linha, aceita, regras) for every line of a sign-up file.

    regras is the list that ``signup_rules`` gives; an e-mail repeats when an existing
    student or any earlier line has it, case ignored.
    """
    has_email = F.col("email").isNotNull() & (F.col("email") != "")
    # One row per address, written out first: joined as a stored table, and once, an
    # address on a large share of all lines can be split over tasks.
    shared_root(raw.sparkSession)
    addresses = (
        raw.where(has_email).select(F.lower("email").alias("_email"), "linha", F.lit(None).cast("boolean").alias("existente"))
        .unionByName(alunos.where(F.col("email").isNotNull()).select(
            F.lower("email").alias("_email"), F.lit(None).cast("bigint").alias("linha"), F.lit(True).alias("existente")))
        .groupBy("_email").agg(F.min("linha").alias("_primeira"), F.max("existente").alias("_existente"))
        .where("_primeira is not null")
        .checkpoint()
    )
    lines = raw.withColumn("_email", F.lower("email")).join(addresses, "_email", "left")
    repeated = F.col("_existente").isNotNull() | (F.col("linha") > F.col("_primeira"))
    regras = signup_rules(as_of, repeated)
    return lines.select("linha", (F.size(regras) == 0).alias("aceita"), regras.alias("regras"))


def screen_signup_files(lines: DataFrame, alunos: DataFrame, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """Every line of sign-up files, judged in daily batches: typed text columns, aceita and regras.

    ``lines`` is what :func:`lectern.sources.csv_lines.file_lines` gives, with recebido_em; the
    batch (``lote``) is its UTC date.  A file with a wrong header has all its lines refused, and a
    line that does not fit its header is refused alone; neither takes part in anything else.  An
    e-mail repeats when a student has it, when a line of lower id in the same batch has it,
    accepted or not, or when a line was accepted with it in an earlier batch.
    """
    shared_root(lines.sparkSession)
    names, optional = ["nome", "email", "data_nascimento"], ["data_cadastro"]
    fits = F.array_sort("cabecalho").isin(F.array_sort(F.array(*map(F.lit, names))), F.array_sort(F.array(*map(F.lit, names + optional))))
    unreadable = F.when(~F.coalesce(fits, F.lit(False)), F.lit("arquivo:cabecalho")).when(F.col("campos").isNull(), F.lit("linha:campos"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("recebido_em") / 86_400_000_000).cast("int"))
    read = lines.select("id", day.alias("lote"), unreadable.alias("_ilegivel"), *[
        F.when(unreadable.isNull(), field(c)).alias(c) for c in names + optional])
    read = read.withColumns({"data_cadastro": F.nullif("data_cadastro", F.lit("")), "_email": F.nullif(F.lower("email"), F.lit(""))}).checkpoint()
    # The first line of an address in a batch is its only chance there; the first batch where that
    # line breaks no other rule takes the address for good.
    chance = (
        read.where("_email is not null").withColumn("_valida", F.size(signup_rules(as_of, F.lit(False))) == 0)
        .groupBy("_email", "lote").agg(F.min("id").alias("_primeira"), F.min_by("_valida", "id").alias("_valida"))
    )
    known = alunos.where(F.col("email").isNotNull()).select(F.lower("email").alias("_email")).distinct().withColumn("_existente", F.lit(True))
    taken = chance.groupBy("_email").agg(F.min(F.when(F.col("_valida"), F.col("lote"))).alias("_tomado")).join(known, "_email", "left")
    addresses = chance.drop("_valida").join(taken, "_email").checkpoint()
    repeated = (F.col("_existente").isNotNull() | (F.col("id") > F.col("_primeira"))
                | F.coalesce(F.col("lote") > F.col("_tomado"), F.lit(False)))
    regras = F.when(F.col("_ilegivel").isNotNull(), F.array("_ilegivel")).otherwise(signup_rules(as_of, repeated))
    return read.join(addresses, ["_email", "lote"], "left").select(
        "id", "lote", *names, *optional, (F.size(regras) == 0).alias("aceita"), regras.alias("regras"))


def accepted_students(
    raw: DataFrame, alunos: DataFrame, as_of: dt.date | str = "2024-08-31", next_id: int = 1
) -> DataFrame:
    """The lines that the screening accepts, as ``typed_students``."""
    accepted = screen_student_signups(raw, alunos, as_of).where("aceita").select("linha")
    return typed_students(raw.join(accepted, "linha", "left_semi"), as_of, next_id)


def typed_students(
    accepted: DataFrame, as_of: dt.date | str = "2024-08-31", next_id: int = 1, order: tuple[str, ...] = ("linha",)
) -> DataFrame:
    """Accepted lines as typed student rows: the ``order`` columns, id, nome, email, data_nascimento, data_cadastro.

    Ids are next_id, next_id+1, ... in ``order``; a line without a sign-up time gets as_of
    at 00:00 UTC.
    """
    rows = accepted.select(
        *order,
        "nome",
        "email",
        _parsed_birth().alias("data_nascimento"),
        F.coalesce(_parsed_signup(), utc_instant(as_date(as_of))).alias("data_cadastro"),
    )
    return assign_ids(rows, order, start=next_id).select(
        *order, "id", "nome", "email", "data_nascimento", "data_cadastro"
    )


_SCREEN_SQL_BODY = rf"""
WITH r AS (SELECT *, lower(email) AS e,
                  CASE WHEN regexp_full_match(data_nascimento, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(data_nascimento, '%Y-%m-%d') AS DATE) END AS nasc,
                  CASE WHEN regexp_full_match(data_cadastro, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                       THEN try_strptime(data_cadastro, '%Y-%m-%d %H:%M:%S') END AS cad
           FROM importacao_alunos),
k AS (SELECT DISTINCT lower(email) AS e FROM alunos WHERE email IS NOT NULL),
f AS (SELECT lower(email) AS e, min(linha) AS primeira FROM importacao_alunos
      WHERE email IS NOT NULL AND email <> '' GROUP BY 1),
x AS (SELECT r.*, list_sort(list_filter([
        CASE WHEN r.nome IS NULL THEN 'nome:nulo' END,
        CASE WHEN r.nome IS NOT NULL AND trim(r.nome, ' ') = '' THEN 'nome:vazio' END,
        CASE WHEN length(r.nome) > 100 THEN 'nome:tamanho' END,
        CASE WHEN r.email IS NULL OR r.email = '' THEN 'email:nulo' END,
        CASE WHEN r.email <> '' AND NOT regexp_full_match(r.email, '{EMAIL_PATTERN_FULL}') THEN 'email:formato' END,
        CASE WHEN r.email <> '' AND (k.e IS NOT NULL OR r.linha > f.primeira) THEN 'email:unico' END,
        CASE WHEN r.data_nascimento IS NULL OR trim(r.data_nascimento, ' ') = '' THEN 'data_nascimento:nulo' END,
        CASE WHEN NOT (r.data_nascimento IS NULL OR trim(r.data_nascimento, ' ') = '') AND r.nasc IS NULL
             THEN 'data_nascimento:tipo' END,
        CASE WHEN NOT (r.nasc BETWEEN DATE '1900-01-01' AND DATE '2024-08-31') THEN 'data_nascimento:faixa' END,
        CASE WHEN r.data_cadastro IS NOT NULL AND r.cad IS NULL THEN 'data_cadastro:tipo' END
      ], lambda v: v IS NOT NULL)) AS regras
      FROM r LEFT JOIN k ON k.e = r.e LEFT JOIN f ON f.e = r.e)
"""

IMPORT_STUDENTS_CSV_SQL = _SCREEN_SQL_BODY + "SELECT linha, len(regras) = 0 AS aceita, regras FROM x"

APPEND_STUDENTS_CHECKED_SQL = _SCREEN_SQL_BODY + """
SELECT linha, (SELECT coalesce(max(id), 0) FROM alunos) + row_number() OVER (ORDER BY linha) AS id,
       nome, email, nasc AS data_nascimento,
       coalesce(timezone('UTC', cad), TIMESTAMPTZ '2024-08-31 00:00:00+00') AS data_cadastro
FROM x WHERE len(regras) = 0
"""
