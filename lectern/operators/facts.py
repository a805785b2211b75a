"""Per-course and per-enrollment aggregates shared by the reports.

Every report aggregates the big fact tables (enrollments, progress,
reviews) down to one row per course or per enrollment *before* joining
them to anything else.  That keeps joins small, avoids fan-out between
fact tables, and lets Spark's partial aggregation absorb hot keys such as
a course that holds a large share of all enrollments: each task combines
its own rows for the hot key before the shuffle, so no single task ever
receives the raw rows of that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import distinct_ids, is_revenue
from lectern.session import shared_root
from lectern.sources.tables import Tables


def _one_per_id(db: Tables, table: str, columns: tuple[str, ...]) -> DataFrame:
    if table in db.unique:
        df = db[table]
        return df.select("id", *[c for c in columns if c != "id"]) if columns else df
    return distinct_ids(db[table], *columns)


def enrollments(db: Tables, *columns: str) -> DataFrame:
    """Enrollments with identical copies collapsed to one row per id (id plus ``columns``)."""
    return _one_per_id(db, "matriculas", columns)


def progress(db: Tables, *columns: str) -> DataFrame:
    """Lesson progress with identical copies collapsed to one row per id (id plus ``columns``)."""
    return _one_per_id(db, "progresso_aulas", columns)


def lesson_course(db: Tables) -> DataFrame:
    """(aula_id, curso_id) for every lesson whose module exists."""
    return db.aulas.select(F.col("id").alias("aula_id"), "modulo_id").join(
        db.modulos.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id"
    ).select("aula_id", "curso_id")


def lessons_per_course(db: Tables) -> DataFrame:
    """(curso_id, aulas): lessons of the course's modules; only courses with lessons."""
    return lesson_course(db).groupBy("curso_id").agg(F.count_distinct("aula_id").alias("aulas"))


def course_sizes(db: Tables) -> DataFrame:
    """(curso_id, titulo, aulas) of every course, ``aulas`` NULL without lessons.

    Written out first: joined as a stored table, and once, a course with a large
    share of all enrollments can be split over tasks.
    """
    shared_root(db.cursos.sparkSession)
    courses = db.cursos.select(F.col("id").alias("curso_id"), "titulo")
    return courses.join(lessons_per_course(db), "curso_id", "left").checkpoint()


def completed_per_enrollment(db: Tables) -> DataFrame:
    """(matricula_id, concluidas): distinct completed progress ids, on any lesson."""
    return (
        db.progresso_aulas.where(F.col("concluida"))
        .groupBy("matricula_id")
        .agg(F.count_distinct("id").alias("concluidas"))
    )


def enrollment_stats_per_course(db: Tables) -> DataFrame:
    """Per curso_id over distinct enrollment ids of any status.

    matriculas: enrollments; alunos: distinct students; ativas: exactly
    'ativa'; faturamento: valor_pago of those not exactly 'cancelada'
    (NULL when none).
    """
    return (
        enrollments(db, "curso_id", "aluno_id", "status", "valor_pago")
        .groupBy("curso_id")
        .agg(
            F.count("*").alias("matriculas"),
            F.count_distinct("aluno_id").alias("alunos"),
            F.count_if(F.col("status") == "ativa").alias("ativas"),
            F.sum(F.when(is_revenue(), F.col("valor_pago"))).alias("faturamento"),
        )
    )


def review_stats_per_course(db: Tables) -> DataFrame:
    """(curso_id, soma_notas, avaliacoes) over every review row."""
    return db.avaliacoes.groupBy("curso_id").agg(
        F.sum(F.col("nota").cast("long")).alias("soma_notas"),
        F.count("*").alias("avaliacoes"),
    )


def completed_per_course(db: Tables) -> DataFrame:
    """(curso_id, concluidas): completed progress ids of the course's existing enrollments.

    Progress is first reduced to one row per enrollment, so the join to the
    enrollments is enrollment-sized instead of progress-sized.
    """
    per_enrollment = completed_per_enrollment(db)
    owners = enrollments(db, "curso_id").select(F.col("id").alias("matricula_id"), "curso_id")
    return (
        per_enrollment.join(owners, "matricula_id")
        .groupBy("curso_id")
        .agg(F.sum("concluidas").alias("concluidas"))
    )
