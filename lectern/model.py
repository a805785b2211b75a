"""Declarative description of the course platform's tables.

Every table is described once: its typed schema, which columns may be
NULL, its declared unique keys, its references to parent tables, and the
value rules the platform enforces.  Readers, integrity checks, loads and
maintenance jobs all take their rules from here, so a rule is stated in
exactly one place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The nine tables of the platform, in a valid load order (parents first).
COURSE_TABLES = (
    "alunos",
    "instrutores",
    "categorias",
    "cursos",
    "modulos",
    "aulas",
    "matriculas",
    "progresso_aulas",
    "avaliacoes",
)

# Allowed labels of the three enumerated columns, in declared order.
NIVEIS = ("iniciante", "intermediario", "avancado")
TIPOS_AULA = ("video", "texto", "quiz")
STATUS_MATRICULA = ("ativa", "concluida", "cancelada")


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(columns: str) -> T.StructType:
    """Struct type from 'name type, name type, ...' using the few types above."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """One table: schema, optional columns, keys, parents and value rules."""

    name: str
    schema: T.StructType
    optional: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    parents: tuple[tuple[str, str], ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    non_blank: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    emails: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


TABLES: dict[str, TableSpec] = {
    "alunos": TableSpec(
        "alunos",
        _schema("id bigint, nome string, email string, data_nascimento date, data_cadastro timestamp"),
        max_length={"nome": 100},
        non_blank=("nome",),
        emails=("email",),
    ),
    "instrutores": TableSpec(
        "instrutores",
        _schema("id bigint, nome string, email string, especialidade string, biografia string"),
        optional=("biografia",),
        max_length={"nome": 100, "especialidade": 100},
        non_blank=("nome", "especialidade"),
        emails=("email",),
    ),
    "categorias": TableSpec(
        "categorias",
        _schema("id bigint, nome string, descricao string"),
        optional=("descricao",),
        unique_keys=(("nome",),),
        max_length={"nome": 80},
        non_blank=("nome",),
    ),
    "cursos": TableSpec(
        "cursos",
        _schema(
            "id bigint, titulo string, descricao string, categoria_id bigint, instrutor_id bigint, "
            "preco decimal(10,2), carga_horaria int, nivel string, data_criacao timestamp"
        ),
        optional=("descricao",),
        parents=(("categoria_id", "categorias"), ("instrutor_id", "instrutores")),
        max_length={"titulo": 150},
        non_blank=("titulo",),
        enums={"nivel": NIVEIS},
    ),
    "modulos": TableSpec(
        "modulos",
        _schema("id bigint, curso_id bigint, titulo string, ordem smallint, descricao string"),
        optional=("descricao",),
        unique_keys=(("curso_id", "ordem"),),
        parents=(("curso_id", "cursos"),),
        max_length={"titulo": 150},
        non_blank=("titulo",),
    ),
    "aulas": TableSpec(
        "aulas",
        _schema(
            "id bigint, modulo_id bigint, titulo string, ordem smallint, "
            "duracao_minutos smallint, tipo string"
        ),
        unique_keys=(("modulo_id", "ordem"),),
        parents=(("modulo_id", "modulos"),),
        max_length={"titulo": 150},
        non_blank=("titulo",),
        enums={"tipo": TIPOS_AULA},
    ),
    "matriculas": TableSpec(
        "matriculas",
        _schema(
            "id bigint, aluno_id bigint, curso_id bigint, data_matricula date, data_conclusao date, "
            "status string, valor_pago decimal(10,2)"
        ),
        optional=("data_conclusao",),
        unique_keys=(("aluno_id", "curso_id"),),
        parents=(("aluno_id", "alunos"), ("curso_id", "cursos")),
        enums={"status": STATUS_MATRICULA},
    ),
    "progresso_aulas": TableSpec(
        "progresso_aulas",
        _schema(
            "id bigint, matricula_id bigint, aula_id bigint, concluida boolean, "
            "data_conclusao timestamp, tempo_assistido_minutos int"
        ),
        optional=("data_conclusao",),
        unique_keys=(("matricula_id", "aula_id"),),
        parents=(("matricula_id", "matriculas"), ("aula_id", "aulas")),
    ),
    "avaliacoes": TableSpec(
        "avaliacoes",
        _schema(
            "id bigint, matricula_id bigint, curso_id bigint, nota smallint, comentario string, "
            "data_avaliacao timestamp"
        ),
        optional=("comentario",),
        unique_keys=(("matricula_id",),),
        parents=(("matricula_id", "matriculas"), ("curso_id", "cursos")),
    ),
}


def load_levels() -> list[list[str]]:
    """The nine tables in groups: a table's parents are all in earlier groups."""
    level: dict[str, int] = {}
    for name in COURSE_TABLES:
        level[name] = 1 + max((level[parent] for _, parent in TABLES[name].parents), default=0)
    return [[name for name in COURSE_TABLES if level[name] == k] for k in range(1, max(level.values()) + 1)]


# The enrollment change feed: each row is the full new state of one
# enrollment as of alterado_em (event time); recebido_em is arrival time.
MUDANCAS_MATRICULA = _schema(
    "id bigint, matricula_id bigint, aluno_id bigint, curso_id bigint, data_matricula date, "
    "data_conclusao date, status string, valor_pago decimal(10,2), alterado_em timestamp, "
    "recebido_em timestamp"
)

# A raw student sign-up file: every field as uploaded text.
IMPORTACAO_ALUNOS = _schema(
    "linha bigint, nome string, email string, data_nascimento string, data_cadastro string"
)

EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "mudancas_matricula": MUDANCAS_MATRICULA,
    "importacao_alunos": IMPORTACAO_ALUNOS,
    # Enrollments that were deleted, as of excluido_em; recebido_em is arrival time.
    "exclusoes_matricula": _schema("id bigint, matricula_id bigint, excluido_em timestamp, recebido_em timestamp"),
    # New values of single progress rows, in batches (lote_id).
    "correcoes_progresso": _schema(
        "progresso_id bigint, lote_id bigint, concluida boolean, data_conclusao timestamp, tempo_assistido_minutos int"),
    # Lines of uploaded CSV files: student sign-ups, and whole platforms.
    "linhas_cadastro": _schema("id bigint, arquivo_id bigint, recebido_em timestamp, texto string"),
    "linhas_carga": _schema("id bigint, arquivo_id bigint, texto string"),
}

# The seven columns an enrollment state is made of.
ENROLLMENT_COLUMNS = TABLES["matriculas"].columns


def schema_of(table: str) -> T.StructType:
    """Declared schema of a course table, the change feed or the import file."""
    if table in TABLES:
        return TABLES[table].schema
    return EXTRA_SCHEMAS[table]
