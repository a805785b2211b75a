"""Approximate counts and quantiles against exact ones."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lectern.plans import approx, upkeep
from lectern.sources.tables import read_table


@pytest.fixture(scope="module")
def enrollments(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "matriculas").distinct().collect()


def test_distinct_students_per_course_and_month(spark, data_dir, enrollments):
    courses, months = defaultdict(set), defaultdict(set)
    for r in enrollments:
        courses[r.curso_id].add(r.aluno_id)
        months[f"{r.data_matricula:%Y-%m}"].add(r.aluno_id)
    got = {r.id: r.alunos_aprox for r in approx.students_per_course_approx(spark, f"{data_dir}/sf0.01").collect()}
    assert all(n == pytest.approx(len(courses[k]), rel=0.05) for k, n in got.items()) and max(map(len, courses.values())) > 500
    got = {r.mes: r.alunos_aprox for r in approx.distinct_students_by_month_approx(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {k: pytest.approx(len(v), rel=0.02) for k, v in months.items()}


def test_reach_of_every_twelve_months(spark, data_dir, enrollments, scratch):
    month = lambda d: d.year * 12 + d.month - 1
    last, exact = max(month(r.data_matricula) for r in enrollments), defaultdict(set)
    for r in enrollments:
        for end in range(month(r.data_matricula), min(month(r.data_matricula) + 11, last) + 1):
            exact[r.curso_id, f"{end // 12}-{end % 12 + 1:02}"].add(r.aluno_id)
    got = {(r.curso_id, r.mes): r.alunos_aprox for r in upkeep.course_reach(spark, f"{data_dir}/sf0.01", scratch).collect()}
    assert got == {k: pytest.approx(len(v), rel=0.05) for k, v in exact.items()}


def test_watch_time_quantiles(spark, data_dir, enrollments):
    owner, minutes = {r.id: r.curso_id for r in enrollments}, defaultdict(list)
    for r in read_table(spark, f"{data_dir}/sf0.01", "progresso_aulas").distinct().collect():
        if r.matricula_id in owner:
            minutes[owner[r.matricula_id]].append(r.tempo_assistido_minutos)
    got = {r.curso_id: r for r in approx.lesson_watch_quantiles(spark, f"{data_dir}/sf0.01").collect()}
    assert got.keys() == minutes.keys()
    for course, values in minutes.items():
        assert got[course].n == len(values)
        for share, value in ((0.5, got[course].mediana), (0.9, got[course].p90)):
            below, upto = (sum(test(v) for v in values) / len(values) for test in (lambda v: v < value, lambda v: v <= value))
            assert below - 0.01 <= share <= upto + 0.01
