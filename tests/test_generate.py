"""Generated tables: valid under every rule, within their ranges, and independent of partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from lectern.operators import generate, integrity, sizing
from lectern.sources.tables import Tables

AS_OF = dt.date(2024, 8, 31)


@pytest.fixture(scope="module")
def generated(spark):
    alunos, instrutores = generate.gen_people(spark.range(1, 301), spark.range(1, 21), seed=5, as_of=AS_OF)
    categorias, cursos = generate.gen_catalog(instrutores, 40, 6, seed=5, as_of=AS_OF)
    modulos, aulas = generate.gen_curriculum(cursos, seed=5)
    matriculas = generate.gen_enrollments(alunos, cursos, 600, seed=5, as_of=AS_OF)
    progresso = generate.gen_progress(matriculas, modulos, aulas, seed=5)
    avaliacoes = generate.gen_reviews(matriculas, spark.createDataFrame([], "matricula_id long"), 1, seed=5, as_of=AS_OF)
    frames = dict(alunos=alunos, instrutores=instrutores, categorias=categorias, cursos=cursos, modulos=modulos,
                  aulas=aulas, matriculas=matriculas, progresso_aulas=progresso, avaliacoes=avaliacoes)
    return Tables({k: v.cache() for k, v in frames.items()})


def test_generated_dataset_breaks_no_rule(generated):
    # Reviews may be dated after as_of, so only the review-date range is outside the audit here.
    assert integrity.validate_all(generated, "2025-12-31").count() == 0


def test_people_ranges(generated):
    s = generated.alunos.agg(
        F.min(F.datediff(F.lit(AS_OF), "data_nascimento")).alias("young"),
        F.max(F.datediff(F.lit(AS_OF), "data_nascimento")).alias("old"),
        F.count_distinct("email").alias("emails"),
        F.count_if(F.col("email") != F.lower("email")).alias("upper"),
    ).first()
    assert s["young"] >= 18 * 365 and s["old"] <= 45 * 365 and s["emails"] == 300 and s["upper"] == 0
    assert generated.instrutores.where(F.length("biografia") > 180).count() == 0


def test_catalog_ranges(generated):
    n_cat = generated.categorias.count()
    assert 5 <= n_cat <= 8
    s = generated.cursos.agg(F.min("preco"), F.max("preco"), F.min("carga_horaria"), F.max("carga_horaria")).first()
    assert float(s[0]) >= 49.90 and float(s[1]) <= 499.90 and s[2] >= 8 and s[3] <= 48


def test_curriculum_counts_and_positions(generated):
    per_course = generated.modulos.groupBy("curso_id").agg(F.count("*").alias("n"), F.max("ordem").alias("top"))
    assert per_course.where((F.col("n") < 3) | (F.col("n") > 5) | (F.col("n") != F.col("top"))).count() == 0
    per_module = generated.aulas.groupBy("modulo_id").agg(F.count("*").alias("n"), F.max("ordem").alias("top"))
    assert per_module.where((F.col("n") < 3) | (F.col("n") > 6) | (F.col("n") != F.col("top"))).count() == 0


def test_enrollments_are_distinct_pairs_with_discounts(generated):
    m = generated.matriculas
    assert m.count() <= 600 and m.select("aluno_id", "curso_id").distinct().count() == m.count()
    priced = m.join(generated.cursos.select(F.col("id").alias("curso_id"), "preco"), "curso_id")
    assert priced.where((F.col("valor_pago") > F.col("preco")) | (F.col("valor_pago") < F.col("preco") * 0.8 - 0.01)).count() == 0
    share = {r["status"]: r["count"] / m.count() for r in m.groupBy("status").count().collect()}
    assert 0.3 < share["concluida"] < 0.6 and 0.1 < share["cancelada"] < 0.3


def test_progress_picks_distinct_lessons_of_the_course(generated):
    lessons = generated.aulas.join(
        generated.modulos.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id"
    ).select(F.col("id").alias("aula_id"), "curso_id", "duracao_minutos")
    p = generated.progresso_aulas.join(generated.matriculas.select(F.col("id").alias("matricula_id"), "curso_id"), "matricula_id")
    assert p.join(lessons, ["aula_id", "curso_id"], "left_anti").count() == 0
    per = p.groupBy("matricula_id").agg(F.count("*").alias("k"), F.count_distinct("aula_id").alias("u"))
    assert per.where((F.col("k") != F.col("u")) | (F.col("k") > 10)).count() == 0


def test_generation_does_not_depend_on_partitioning(spark):
    a1, _ = generate.gen_people(spark.range(1, 201).repartition(1), spark.range(1, 3), seed=9, as_of=AS_OF)
    a2, _ = generate.gen_people(spark.range(1, 201).repartition(7), spark.range(1, 3), seed=9, as_of=AS_OF)
    assert sorted(rows(a1)) == sorted(rows(a2))
    c1 = generate.gen_enrollments(a1, generate.gen_catalog(spark.range(1, 5), 30, seed=9)[1], 100, seed=9)
    c2 = generate.gen_enrollments(a2.repartition(5), generate.gen_catalog(spark.range(1, 5).repartition(3), 30, seed=9)[1], 100, seed=9)
    assert sorted(rows(c1)) == sorted(rows(c2))


def test_enrollments_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    students = generate.gen_people(spark.range(1, 40), spark.range(1, 5), seed=3)[0]
    courses = generate.gen_catalog(spark.range(1, 5), 6, seed=3)[1]
    few = generate.gen_enrollments(students, courses, 200, seed=3).collect()  # of 234 pairs, so that many draws repeat
    monkeypatch.setattr(sizing, "EACH", 50)
    assert len(few) == 200 and sorted(generate.gen_enrollments(students, courses, 200, seed=3).collect(), key=str) == sorted(few, key=str)
