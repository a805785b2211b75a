"""Search index and recommendations against plain loops."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lectern.operators.course_pages import related_courses
from lectern.plans import jobs
from lectern.sources.tables import Tables, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder if os.path.isdir(folder) else pytest.skip("no such dataset")


def words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M").lower()
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in plain).split()


def test_every_word_of_the_catalog_is_indexed(spark, root, scratch):
    courses, modules, lessons = (read_table(spark, root, t).collect() for t in ("cursos", "modulos", "aulas"))
    title, content, owner = Counter(), Counter(), {}
    for c in courses:
        title.update((w, c.id) for w in words(c.titulo))
        content.update((w, c.id) for w in words(c.descricao))
    for m in modules:
        if m.curso_id in {c.id for c in courses}:
            owner[m.id] = m.curso_id
            content.update((w, m.curso_id) for w in words(m.titulo) + words(m.descricao))
    for a in lessons:
        if a.modulo_id in owner:
            content.update((w, owner[a.modulo_id]) for w in words(a.titulo))
    got = jobs.course_search_index(spark, root, scratch).collect()
    assert {(r.palavra, r.curso_id): (r.no_titulo, r.no_conteudo) for r in got} == {k: (title[k], content[k]) for k in title.keys() | content.keys()}


def test_recommendations_add_up_similarities(spark, root):
    related, taken = defaultdict(list), defaultdict(set)
    for r in jobs.related_courses(spark, root).collect():
        related[r.curso_id].append((r.relacionado_id, Decimal(r.semelhanca).quantize(Decimal("0.000001"), ROUND_HALF_UP)))
    for r in read_table(spark, root, "matriculas").collect():
        taken[r.aluno_id].add(r.curso_id)
    known, expected = {r.id for r in read_table(spark, root, "cursos").collect()}, {}
    for student, own in taken.items():
        score = defaultdict(Decimal)
        for course in own:
            for other, value in related[course]:
                if other not in own and other in known:
                    score[other] += value
        best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected |= {(student, k + 1): (course, value) for k, (course, value) in enumerate(best)}
    got = jobs.recommended_courses(spark, root).collect()
    assert {(r.aluno_id, r.posicao): (r.curso_id, r.pontuacao) for r in got} == expected


@pytest.mark.parametrize("many", [1000, 2])
def test_related_courses_share_most_students(spark, root, many):
    students = defaultdict(set)
    for r in read_table(spark, root, "matriculas").collect():
        students[r.curso_id].add(r.aluno_id)
    expected = {}
    for course, own in students.items():
        alike = [(len(own & s) / len(own | s), other, len(own & s)) for other, s in students.items() if other != course and own & s]
        for k, (value, other, common) in enumerate(sorted(alike, key=lambda x: (-x[0], x[1]))[:5]):
            expected[course, k + 1] = other, common, pytest.approx(value)
    got = related_courses(Tables.read(spark, root), many=many).collect()
    assert {(r.curso_id, r.posicao): (r.relacionado_id, r.em_comum, r.semelhanca) for r in got} == expected


def test_pairs_of_courses_are_counted_in_many_parts(spark, root):
    db = Tables.read(spark, root)
    assert sorted(related_courses(db, many=3, pairs=5000).collect()) == sorted(related_courses(db).collect())


def test_recommendations_move_each_student_once(spark, root):
    plan = jobs.recommended_courses(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
