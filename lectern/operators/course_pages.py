"""What a course page shows: the course as one nested document, and related courses."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.exprs import ratio2
from lectern.session import shared_root
from lectern.sources.tables import Tables


def _ordered(*fields: str) -> Column:
    """The rows of a group as structs of ``fields`` (which start with id, ordem), by ordem, then id."""
    rows = F.array_sort(F.collect_list(F.struct("ordem", "id", *fields[2:])))
    return F.transform(rows, lambda row: F.struct(*[row[f].alias(f) for f in fields]))


def course_documents(db: Tables) -> DataFrame:
    """One row per course with its modules, their lessons, total minutes and ratings.

    Groups are as large as a course's curriculum.  Missing modules or lessons are
    empty lists; an unknown category or instructor is NULL.
    """
    lessons = db.aulas.groupBy("modulo_id").agg(
        _ordered("id", "ordem", "titulo", "tipo", "duracao_minutos").alias("aulas"),
        F.sum("duracao_minutos").alias("_minutos"))
    none = "cast(array() as array<struct<id: bigint, ordem: smallint, titulo: string, tipo: string, duracao_minutos: smallint>>)"
    modules = (
        db.modulos.join(lessons.withColumnRenamed("modulo_id", "id"), "id", "left")
        .withColumn("aulas", F.coalesce("aulas", F.expr(none)))
        .groupBy(F.col("curso_id").alias("id"))
        .agg(_ordered("id", "ordem", "titulo", "aulas").alias("modulos"), F.sum("_minutos").alias("total_minutos"))
    )
    ratings = db.avaliacoes.groupBy(F.col("curso_id").alias("id")).agg(
        F.sum("nota").alias("_soma"), F.count("nota").alias("qtd_avaliacoes"))
    names = [db[t].select(F.col("id").alias(k), F.col("nome").alias(c)) for t, k, c in (
        ("categorias", "categoria_id", "categoria"), ("instrutores", "instrutor_id", "instrutor"))]
    empty = none.replace("tipo: string, duracao_minutos: smallint>>", "aulas: " + none[len("cast(array() as "):-1] + ">>")
    return (
        db.cursos.join(names[0], "categoria_id", "left").join(names[1], "instrutor_id", "left")
        .join(modules, "id", "left").join(ratings, "id", "left")
        .select(
            F.col("id").alias("curso_id"), "titulo", "categoria", "instrutor", "nivel", "preco",
            F.coalesce("modulos", F.expr(empty)).alias("modulos"),
            F.coalesce("total_minutos", F.lit(0)).cast("bigint").alias("total_minutos"),
            ratio2("_soma", "qtd_avaliacoes").alias("media_avaliacoes"),
            F.coalesce("qtd_avaliacoes", F.lit(0)).cast("bigint").alias("qtd_avaliacoes"))
    )


def recommended_courses(enrollments: DataFrame, courses: DataFrame, related: DataFrame, keep: int = 5) -> DataFrame:
    """For each student, up to ``keep`` courses related to those they have taken, best first.

    A candidate's score adds up its similarity (to 6 places) to each of the student's courses that it
    is related to.  ``related`` has few rows for each course, so the work grows with the enrollments.
    """
    taken = enrollments.select("aluno_id", "curso_id").distinct()
    value = F.round(F.col("semelhanca").cast("decimal(20,12)"), 6).alias("valor")
    known = related.join(courses.select(F.col("id").alias("relacionado_id")), "relacionado_id", "left_semi").select("curso_id", "relacionado_id", value)
    own = taken.where("aluno_id is not null").select("aluno_id", "curso_id", F.lit(None).cast("decimal(12,6)").alias("valor"), F.lit(True).alias("_tem"))
    offered = taken.join(known, "curso_id").select("aluno_id", F.col("relacionado_id").alias("curso_id"), F.col("valor").cast("decimal(12,6)").alias("valor"), F.lit(False).alias("_tem"))
    # Dealt by student once, for the sums, the courses to leave out and the order.
    scored = offered.unionByName(own).repartition("aluno_id").groupBy("aluno_id", "curso_id").agg(
        F.sum("valor").cast("decimal(20,6)").alias("pontuacao"), F.max("_tem").alias("_tem")).where("not _tem")
    place = F.row_number().over(Window.partitionBy("aluno_id").orderBy(F.desc("pontuacao"), "curso_id"))
    return scored.withColumn("posicao", place).where(F.col("posicao") <= keep).select("aluno_id", "posicao", "curso_id", "pontuacao")


def _words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Words in lower case without accents: runs of letters and digits after combining marks are gone."""
    for part in texts:
        plain = part.map(lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M"))
        yield plain.map(lambda text: re.findall(r"[^\W_]+", text.lower()))


def course_search_index(db: Tables) -> DataFrame:
    """Per word and course: how often the word occurs in the course's title, and in its other texts.

    The other texts are its description, its modules' titles and descriptions, and its lessons' titles.
    Neither case nor accents matter.
    """
    modules = db.modulos.join(db.cursos.select(F.col("id").alias("curso_id")), "curso_id", "left_semi")
    lessons = db.aulas.join(modules.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id")
    courses = db.cursos.select(F.col("id").alias("curso_id"), "titulo", "descricao")
    texts = courses.select("curso_id", F.lit(1).alias("_titulo"), F.col("titulo").alias("texto"))
    for rows, column in ((courses, "descricao"), (modules, "titulo"), (modules, "descricao"), (lessons.drop("descricao"), "titulo")):
        texts = texts.unionByName(rows.select("curso_id", F.lit(0).alias("_titulo"), F.col(column).alias("texto")))
    split = F.pandas_udf(_words, "array<string>")
    words = texts.where("texto is not null").select("curso_id", "_titulo", F.explode(split("texto")).alias("palavra"))
    return words.groupBy("palavra", "curso_id").agg(
        F.sum("_titulo").cast("bigint").alias("no_titulo"), F.sum(1 - F.col("_titulo")).cast("bigint").alias("no_conteudo"))


def related_courses(db: Tables, keep: int = 5, many: int = 100, pairs: int = 500_000) -> DataFrame:
    """For each course, the ``keep`` others that share most of their students with it.

    Courses meet through their common students.  Each is in one part of the courses, and all pairs of two parts
    are counted in one task, about ``pairs`` of them.  An account in up to ``many`` courses sends its pairs there.  One in
    more sends only its lists of courses of the two parts, so what is sent grows with its courses, not with their pairs.
    """
    shared_root(db.matriculas.sparkSession)
    taken = db.matriculas.select("aluno_id", "curso_id").distinct().checkpoint()
    courses = taken.groupBy("aluno_id").agg(F.count("*").alias("_d"))
    total = courses.agg(F.sum(F.col("_d") * (F.col("_d") - 1) / 2)).first()[0] or 0
    parts = math.isqrt(int(2 * total / pairs)) + 1
    size = taken.groupBy("curso_id").agg(F.count("*").alias("n"))
    course = F.struct(F.pmod(F.xxhash64("curso_id"), F.lit(parts)).alias("parte"), F.col("curso_id").alias("id"), "n")
    member = taken.join(size, "curso_id").join(courses, "aluno_id").select("aluno_id", "_d", course.alias("a")).checkpoint()

    def met(rows: DataFrame, part: str) -> DataFrame:
        """Pairs of the rows of an account, each pair of parts once."""
        other = rows.select("aluno_id", F.col("a").alias("b"), F.col(part).alias("_parte_b"))
        return rows.withColumn("_parte_a", F.col(part)).join(other, "aluno_id").where("_parte_a <= _parte_b")

    busy = member.where(F.col("_d") > many).groupBy("aluno_id", "a.parte").agg(F.collect_list("a").alias("a"))
    lists = met(busy, "parte").select("_parte_a", "_parte_b", "a", "b")
    few = met(member.where(F.col("_d") <= many), "a.parte").where("a < b").select("_parte_a", "_parte_b", F.array("a").alias("a"), F.array("b").alias("b"))
    tasks = max(int(taken.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts * (parts + 1) // 4)
    both = few.unionByName(lists).repartition(tasks, "_parte_a", "_parte_b")
    counted = (
        both.select("_parte_a", "_parte_b", F.explode("a").alias("a"), "b").select("_parte_a", "_parte_b", "a", F.explode("b").alias("b")).where("a < b")
        .groupBy("_parte_a", "_parte_b", "a.id", "a.n", F.col("b.id").alias("outro"), F.col("b.n").alias("m")).agg(F.count("*").alias("em_comum"))
    )
    ways = [F.struct(F.col(x).alias("curso_id"), F.col(y).alias("relacionado_id")) for x, y in (("id", "outro"), ("outro", "id"))]
    scored = counted.select(F.explode(F.array(*ways)).alias("_par"), "em_comum", (F.col("em_comum") / (F.col("n") + F.col("m") - F.col("em_comum"))).alias("semelhanca"))
    place = F.row_number().over(Window.partitionBy("curso_id").orderBy(F.desc("semelhanca"), "relacionado_id"))
    return scored.select("_par.*", "em_comum", "semelhanca").withColumn("posicao", place).where(F.col("posicao") <= keep).select(
        "curso_id", "posicao", "relacionado_id", "em_comum", "semelhanca")
