"""Shared fixtures: one local Spark session and the small golden dataset."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from lectern.model import TABLES
from lectern.session import build_session
from lectern.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=UTC)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lectern-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


# A small hand-made platform: four students, four instructors (two share a
# name), four categories, four courses (two share a title), curricula, six
# enrollments, progress and reviews, chosen so that each report's edge cases
# show up.  All people, e-mails and texts are made up for the tests.
GOLDEN_ROWS = {
    "alunos": [
        (1, "Alice", "alice@example.com", d("1990-01-01"), ts("2023-01-01")),
        (2, "Beto", "Beto@example.com", d("1900-01-01"), ts("2023-01-01")),
        (3, "Carla", "carla@example.com", d("2000-02-29"), ts("2023-01-01")),
        (4, "Davi", "davi@example.com", d("1985-07-15"), ts("2023-01-01")),
    ],
    "instrutores": [
        (1, "Ana Lima", "ana1@example.com", "SQL", None),
        (2, "Ana Lima", "ana2@example.com", "SQL", None),
        (3, "Bruno Reis", "bruno@example.com", "Redes", None),
        (4, "Caio Melo", "caio@example.com", "Design", None),
    ],
    "categorias": [(1, "Bancos", None), (2, "Infra", None), (3, "Jogos", None), (4, "Artes", None)],
    "cursos": [
        (1, "Introdução SQL", None, 1, 1, Decimal("100.00"), 10, "iniciante", ts("2023-01-01")),
        (2, "Introdução SQL", None, 1, 2, Decimal("200.00"), 20, "intermediario", ts("2023-01-01")),
        (3, "Redes", None, 2, 3, Decimal("300.00"), 30, "avancado", ts("2023-01-01")),
        (4, "Desenho", None, 4, 3, Decimal("0.00"), 1, "iniciante", ts("2023-01-01")),
    ],
    "modulos": [(1, 1, "M1", 2, None), (2, 1, "M2", 1, None), (3, 2, "M3", 1, None), (4, 4, "M4", 1, None),
                (5, 3, "M5", 1, None)],
    "aulas": [
        (1, 1, "A1", 1, 10, "video"), (2, 2, "A2", 2, 20, "texto"), (3, 2, "A3", 1, 30, "quiz"),
        (4, 3, "A4", 1, 10, "video"), (5, 3, "A5", 2, 10, "video"), (6, 4, "A6", 1, 1, "texto"),
    ],
    "matriculas": [
        (1, 1, 1, d("2023-12-10"), d("2024-02-29"), "concluida", Decimal("100.00")),
        (2, 2, 1, d("2024-01-15"), d("2024-02-28"), "concluida", Decimal("90.00")),
        (3, 3, 1, d("2024-01-20"), None, "cancelada", Decimal("80.00")),
        (4, 1, 2, d("2024-03-05"), None, "ativa", Decimal("200.00")),
        (5, 3, 2, d("2024-03-06"), None, "concluida", Decimal("180.00")),
        (6, 2, 3, d("2024-08-01"), None, "ativa", Decimal("300.00")),
    ],
    "progresso_aulas": [
        (1, 1, 1, True, ts("2024-01-05"), 10), (2, 1, 2, True, ts("2024-01-06"), 20),
        (3, 1, 3, True, ts("2024-01-07"), 30), (4, 2, 1, True, ts("2024-02-01"), 10),
        (5, 2, 2, False, None, 5), (6, 4, 4, True, ts("2024-03-10"), 10),
    ],
    "avaliacoes": [
        (1, 1, 1, 5, None, ts("2024-03-01")), (2, 2, 1, 5, None, ts("2024-03-01")),
        (3, 5, 2, 4, None, ts("2024-04-01")),
    ],
}


def make_db(spark, rows: dict[str, list[tuple]] | None = None, **changes: list[tuple]) -> Tables:
    """Tables from row tuples in each table's declared schema (golden rows by default)."""
    data = dict(GOLDEN_ROWS if rows is None else rows)
    data.update(changes)
    return Tables({name: spark.createDataFrame(data[name], TABLES[name].schema) for name in TABLES})


@pytest.fixture()
def golden(spark) -> Tables:
    return make_db(spark)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return [tuple(r) for r in picked.collect()]
