"""Ready-to-run table generators that grow with a dataset folder's tables.

Each generator reads existing tables for its keys or sizes, builds the new
related tables, writes them all into a new folder under the shared working
area and returns the main one read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import generate
from lectern.plans.reports import REPORT_DATE
from lectern.session import job_folder
from lectern.sources.storage import write_dataset
from lectern.sources.tables import read_table, table_path

SEED = 20240831


def _written(spark: SparkSession, job: str, tables: dict[str, DataFrame], main: str) -> DataFrame:
    folder = job_folder(spark, job)
    write_dataset(spark, tables, folder)
    return spark.read.parquet(table_path(folder, main))


def gen_people(spark: SparkSession, root: str) -> DataFrame:
    """New students and instructors, one per existing student and instructor id."""
    alunos, instrutores = generate.gen_people(
        read_table(spark, root, "alunos").select("id"), read_table(spark, root, "instrutores").select("id"),
        SEED, REPORT_DATE,
    )
    return _written(spark, "gen_people", {"alunos": alunos, "instrutores": instrutores}, "alunos")


def gen_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Categories and five courses per existing instructor, taught by those instructors."""
    instrutores = read_table(spark, root, "instrutores")
    n_courses = 5 * instrutores.count()
    categorias, cursos = generate.gen_catalog(instrutores, n_courses, 6, SEED, REPORT_DATE)
    return _written(spark, "gen_catalog", {"categorias": categorias, "cursos": cursos}, "cursos")


def gen_curriculum(spark: SparkSession, root: str) -> DataFrame:
    """Modules and lessons for every existing course; returns the lessons."""
    modulos, aulas = generate.gen_curriculum(read_table(spark, root, "cursos"), SEED)
    return _written(spark, "gen_curriculum", {"modulos": modulos, "aulas": aulas}, "aulas")


def gen_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Up to three enrollments per existing student, over the existing courses."""
    alunos = read_table(spark, root, "alunos")
    matriculas = generate.gen_enrollments(alunos, read_table(spark, root, "cursos"), 3 * alunos.count(), SEED, REPORT_DATE)
    return _written(spark, "gen_enrollments", {"matriculas": matriculas}, "matriculas")


def gen_progress(spark: SparkSession, root: str) -> DataFrame:
    """Lesson progress for every existing enrollment over its course's existing lessons."""
    progresso = generate.gen_progress(
        read_table(spark, root, "matriculas"), read_table(spark, root, "modulos"), read_table(spark, root, "aulas"), SEED
    )
    return _written(spark, "gen_progress", {"progresso_aulas": progresso}, "progresso_aulas")
