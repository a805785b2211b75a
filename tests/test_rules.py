"""Exact rounding, threshold comparisons and every integrity rule at its boundary."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import GOLDEN_ROWS, d, make_db, rows, ts
from lectern.functions.exprs import ratio2
from lectern.operators import integrity

D = Decimal


@pytest.mark.parametrize(
    "a,b,expected",
    [(201, 200, "1.01"), (20302, 20201, "1.00"), (1, 3, "0.33"), (2, 3, "0.67"), (1, 8, "0.13"), (0, 5, "0.00"),
     (-1, 8, "-0.13"), (5, 0, None), (5, None, None)],
)
def test_ratio2_rounds_half_away_from_zero(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    got = df.select(ratio2("a", "b").alias("r")).first()["r"]
    assert got == (None if expected is None else D(expected))


def _rate_db(spark, lessons: int, enrollments: int, completed: int):
    """One course with ``lessons`` lessons, ``enrollments`` enrollments and ``completed`` done rows."""
    base = GOLDEN_ROWS
    aulas = [(100 + i, 1, f"L{i}", i + 1, 10, "video") for i in range(lessons)]
    matriculas = [(100 + e, 1, 1, d("2024-01-01"), None, "ativa", D("1.00")) for e in range(enrollments)]
    progress = [(1000 + k, 100 + (k % enrollments), 100 + (k % lessons), True, ts("2024-01-02"), 10) for k in range(completed)]
    return make_db(spark, {**base, "cursos": base["cursos"][:1], "modulos": [(1, 1, "M", 1, None)], "aulas": aulas,
                           "matriculas": matriculas, "progresso_aulas": progress, "avaliacoes": []})


def _ratings_db(spark, notes: list[int]):
    base = GOLDEN_ROWS
    reviews = [(i + 1, i + 1, 1, n, None, ts("2024-01-01")) for i, n in enumerate(notes)]
    return make_db(spark, {**base, "avaliacoes": reviews})


def _violations(df):
    return sorted(rows(df))


def _change(table: str, index: int, **values):
    """The golden rows with one row of ``table`` changed."""
    from lectern.model import TABLES

    cols = TABLES[table].columns
    changed = [list(r) for r in GOLDEN_ROWS[table]]
    for k, v in values.items():
        changed[index][cols.index(k)] = v
    return {table: [tuple(r) for r in changed]}


def test_golden_data_is_valid(golden):
    assert integrity.validate_all(golden, "2024-08-31").count() == 0


@pytest.mark.parametrize(
    "table,index,values,expected",
    [
        ("alunos", 0, {"nome": "x" * 101}, ("alunos", 1, "nome:tamanho")),
        ("cursos", 0, {"titulo": "t" * 151}, ("cursos", 1, "titulo:tamanho")),
        ("categorias", 0, {"nome": "c" * 81}, ("categorias", 1, "nome:tamanho")),
    ],
)
def test_check_types(spark, table, index, values, expected):
    assert _violations(integrity.check_types(make_db(spark, **_change(table, index, **values)))) == [expected]


def test_check_types_counts_code_points(spark):
    accented = "á" * 100
    decomposed = "a\u0301" * 50 + "b"  # 50 letters written as letter + combining accent: 101 code points
    assert integrity.check_types(make_db(spark, **_change("alunos", 0, nome=accented))).count() == 0
    assert _violations(integrity.check_types(make_db(spark, **_change("alunos", 0, nome=decomposed)))) == [
        ("alunos", 1, "nome:tamanho")
    ]


def test_check_not_null(spark):
    assert _violations(integrity.check_not_null(make_db(spark, **_change("alunos", 1, nome=None)))) == [
        ("alunos", 2, "nome:nulo")
    ]
    assert integrity.check_not_null(make_db(spark, **_change("instrutores", 0, biografia=None))).count() == 0
    assert integrity.check_not_null(make_db(spark, **_change("alunos", 1, nome=""))).count() == 0


def test_check_enums(spark):
    assert _violations(integrity.check_enums(make_db(spark, **_change("matriculas", 3, status="Ativa")))) == [
        ("matriculas", 4, "status:enum")
    ]
    assert _violations(integrity.check_enums(make_db(spark, **_change("aulas", 0, tipo="vídeo")))) == [
        ("aulas", 1, "tipo:enum")
    ]


def test_check_non_blank(spark):
    assert _violations(integrity.check_non_blank(make_db(spark, **_change("cursos", 2, titulo="   ")))) == [
        ("cursos", 3, "titulo:vazio")
    ]
    for passing in ("\t", "\n", " "):
        assert integrity.check_non_blank(make_db(spark, **_change("cursos", 2, titulo=passing))).count() == 0


@pytest.mark.parametrize("email", ["a@b.c", " alice@example.com", "alice@example.com\n", "alice.example.com", "joão@example.com"])
def test_check_email_format_rejects(spark, email):
    assert _violations(integrity.check_email_format(make_db(spark, **_change("alunos", 0, email=email)))) == [
        ("alunos", 1, "email:formato")
    ]


def test_check_email_format_accepts(spark):
    assert integrity.check_email_format(make_db(spark, **_change("alunos", 0, email="A.b+c@x-y.co"))).count() == 0


@pytest.mark.parametrize(
    "table,index,values,label",
    [
        ("alunos", 0, {"data_nascimento": d("1899-12-31")}, "data_nascimento:faixa"),
        ("alunos", 0, {"data_nascimento": d("2024-09-01")}, "data_nascimento:faixa"),
        ("avaliacoes", 0, {"nota": 0}, "nota:faixa"),
        ("avaliacoes", 0, {"nota": 6}, "nota:faixa"),
        ("cursos", 0, {"preco": D("-0.01")}, "preco:faixa"),
        ("cursos", 0, {"carga_horaria": 0}, "carga_horaria:faixa"),
        ("aulas", 0, {"duracao_minutos": 0}, "duracao_minutos:faixa"),
        ("modulos", 0, {"ordem": 0}, "ordem:faixa"),
        ("matriculas", 0, {"valor_pago": D("-1.00")}, "valor_pago:faixa"),
    ],
)
def test_check_ranges_rejects(spark, table, index, values, label):
    got = _violations(integrity.check_ranges(make_db(spark, **_change(table, index, **values)), "2024-08-31"))
    assert [r[2] for r in got] == [label]


def test_check_ranges_boundaries_pass(spark):
    for values in ({"data_nascimento": d("1900-01-01")}, {"data_nascimento": d("2024-08-31")}):
        assert integrity.check_ranges(make_db(spark, **_change("alunos", 0, **values)), "2024-08-31").count() == 0
    assert integrity.check_ranges(make_db(spark, **_change("cursos", 0, preco=D("0.00"))), "2024-08-31").count() == 0


def test_check_row_consistency(spark):
    early = _change("matriculas", 0, data_conclusao=d("2023-12-09"))
    assert _violations(integrity.check_row_consistency(make_db(spark, **early))) == [
        ("matriculas", 1, "data_conclusao:ordem")
    ]
    same_day = _change("matriculas", 0, data_conclusao=d("2023-12-10"))
    assert integrity.check_row_consistency(make_db(spark, **same_day)).count() == 0
    for values in ({"data_conclusao": None}, {"concluida": False}):
        got = _violations(integrity.check_row_consistency(make_db(spark, **_change("progresso_aulas", 0, **values))))
        assert got == [("progresso_aulas", 1, "concluida:data")]


def test_check_unique_keys(spark):
    second = GOLDEN_ROWS["matriculas"] + [(7, 1, 1, d("2024-05-01"), None, "ativa", D("1.00"))]
    got = _violations(integrity.check_unique_keys(make_db(spark, matriculas=second)))
    assert got == [("matriculas", 1, "aluno_id+curso_id:unico"), ("matriculas", 7, "aluno_id+curso_id:unico")]
    cased = GOLDEN_ROWS["categorias"] + [(5, "infra", None)]
    assert integrity.check_unique_keys(make_db(spark, categorias=cased)).count() == 0


def test_copies_break_the_primary_key_but_not_unique_keys(spark):
    copies = GOLDEN_ROWS["matriculas"] + GOLDEN_ROWS["matriculas"][:1]
    assert _violations(integrity.check_unique_keys(make_db(spark, matriculas=copies))) == [("matriculas", 1, "id:unico")]


def test_check_unique_email(spark):
    students = GOLDEN_ROWS["alunos"] + [(5, "Alicia", "ALICE@example.com", d("1990-01-01"), ts("2023-01-01"))]
    got = _violations(integrity.check_unique_email(make_db(spark, alunos=students)))
    assert got == [("alunos", 1, "email:unico"), ("alunos", 5, "email:unico")]
    teachers = GOLDEN_ROWS["instrutores"] + [(5, "Alice", "alice@example.com", "SQL", None)]
    assert integrity.check_unique_email(make_db(spark, instrutores=teachers)).count() == 0


def test_check_foreign_keys(spark):
    assert _violations(integrity.check_foreign_keys(make_db(spark, **_change("cursos", 0, categoria_id=99)))) == [
        ("cursos", 1, "categoria_id:fk")
    ]


def test_check_review_course(spark):
    moved = _change("avaliacoes", 0, curso_id=2)
    assert _violations(integrity.check_review_course(make_db(spark, **moved))) == [("avaliacoes", 1, "curso_id:diverge")]
    missing = _change("avaliacoes", 0, matricula_id=99)
    assert _violations(integrity.check_review_course(make_db(spark, **missing))) == [
        ("avaliacoes", 1, "matricula_id:inexistente")
    ]
    cancelled = {"avaliacoes": GOLDEN_ROWS["avaliacoes"] + [(4, 3, 1, 3, None, ts("2024-05-01"))]}
    assert integrity.check_review_course(make_db(spark, **cancelled)).count() == 0


def test_check_watch_time(spark):
    over = _change("progresso_aulas", 0, tempo_assistido_minutos=11)
    assert _violations(integrity.check_watch_time(make_db(spark, **over))) == [
        ("progresso_aulas", 1, "tempo_assistido_minutos:excede")
    ]
    other_course = {"progresso_aulas": GOLDEN_ROWS["progresso_aulas"] + [(7, 1, 4, False, None, 10)]}
    assert integrity.check_watch_time(make_db(spark, **other_course)).count() == 0
    unknown = _change("progresso_aulas", 0, aula_id=99)
    assert _violations(integrity.check_watch_time(make_db(spark, **unknown))) == [
        ("progresso_aulas", 1, "aula_id:inexistente")
    ]


def test_validate_all_is_the_union_of_the_checks(spark):
    broken = make_db(
        spark,
        **_change("alunos", 0, nome=None, email="bad"),
        **_change("progresso_aulas", 0, aula_id=99),
        **_change("avaliacoes", 0, curso_id=2, nota=9),
    )
    union = set()
    for name, check in integrity.CHECKS.items():
        union |= set(rows(check(broken, "2024-08-31") if name == "check_ranges" else check(broken)))
    assert set(rows(integrity.validate_all(broken, "2024-08-31"))) == union
    assert ("progresso_aulas", 1, "aula_id:fk") in union and ("progresso_aulas", 1, "aula_id:inexistente") in union


def test_null_values_pass_value_rules(spark):
    db = make_db(spark, **_change("cursos", 0, preco=None, nivel=None, titulo=None))
    labels = {r[2] for r in rows(integrity.validate_all(db, "2024-08-31")) if r[0] == "cursos"}
    assert labels == {"preco:nulo", "nivel:nulo", "titulo:nulo"}
    assert integrity.check_ranges(db, "2024-08-31").where(F.col("tabela") == "cursos").count() == 0
