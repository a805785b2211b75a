"""Reproducible generation of related course tables at any size.

Every random choice is a hash of (seed, field, row key) -- see
:func:`lectern.functions.exprs.draw` -- so the output depends only on the
seed and the input keys, never on partitioning, task order or retries.
Everything is a Spark job: ``spark.range`` or the input tables provide the
keys, ``sequence``/``explode`` expand curricula, joins replace lookups and
:func:`assign_ids` numbers rows without a single-task window.

Draws are uniform and ranges inclusive.  The word lists below are this
library's own small vocabularies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date, distinct_ids, draw, draw_unit, utc_midnight
from lectern.model import NIVEIS, TIPOS_AULA
from lectern.operators.maintain import assign_ids
from lectern.operators.sizing import spread
from lectern.session import shared_root

# Vocabularies for names, specialties, categories, titles and comments.
FIRST_NAMES = (
    "Ana", "Bruno", "Carla", "Daniel", "Eduarda", "Felipe", "Gabriela", "Heitor", "Isabela", "João",
    "Larissa", "Marcos", "Natália", "Otávio", "Paula", "Rafael", "Sofia", "Tiago", "Vitória", "Yuri",
)
LAST_NAMES = (
    "Almeida", "Barbosa", "Cardoso", "Dias", "Esteves", "Ferreira", "Gomes", "Henriques", "Lima", "Moreira",
    "Nunes", "Oliveira", "Pereira", "Queiroz", "Ribeiro", "Santos", "Teixeira", "Vieira", "Xavier", "Zanetti",
)
SPECIALTIES = (
    "Programação", "Dados", "Design", "Marketing", "Finanças", "Idiomas", "Música", "Fotografia", "Gestão", "Saúde",
)
CATEGORY_NAMES = ("Tecnologia", "Negócios", "Artes", "Ciências", "Línguas", "Bem-estar", "Carreira", "Hobbies")
TITLE_PREFIXES = ("Curso de", "Introdução a", "Domine")
TITLE_WORDS = (
    "python", "estatística", "aquarela", "violão", "contabilidade", "espanhol", "fotografia", "liderança",
    "nutrição", "redes", "excel", "oratória", "jardinagem", "culinária", "astronomia", "xadrez",
)
# Accented letters of the vocabularies and their plain ASCII forms, for e-mails.
ACCENTED = "áâãéêíóôõúç"
UNACCENTED = "aaaeeiooouc"
COMMENTS = ("Ótimo curso", "Muito bom", "Gostei bastante", "Poderia ser melhor", "Excelente didática", "Recomendo")


def _pick(seed: int, field: str, key: Column, words: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), draw(seed, field, key, 1, len(words)).cast("int"))


def _moment_in_day(seed: int, field: str, key: Column, day: Column) -> Column:
    """A time on the given day (UTC), second resolution."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + draw(seed, field, key, 0, 86399))


def gen_people(
    student_keys: DataFrame, instructor_keys: DataFrame, seed: int = 1, as_of: dt.date | str = "2024-08-31"
) -> tuple[DataFrame, DataFrame]:
    """Students and instructors, one per key id (a DataFrame with column ``id``).

    E-mails are lower case and unique because they embed the id.  Students
    were born 18 to 45 years (in days) before as_of and signed up 0-730 days
    before it; instructors get one of 10 specialties and a biography of at
    most 180 characters.
    """
    day = F.lit(as_date(as_of))
    k = F.col("id")
    first, last = _pick(seed, "nome", k, FIRST_NAMES), _pick(seed, "sobrenome", k, LAST_NAMES)
    alunos = student_keys.select(
        k.cast("long").alias("id"),
        F.concat_ws(" ", first, last).alias("nome"),
        F.translate(
            F.lower(F.format_string("%s.%s.%d@alunos.exemplo.com.br", first, last, k)), ACCENTED, UNACCENTED
        ).alias("email"),
        F.date_sub(day, draw(seed, "nascimento", k, 18 * 365, 45 * 365).cast("int")).alias("data_nascimento"),
        _moment_in_day(seed, "hora", k, F.date_sub(day, draw(seed, "cadastro", k, 0, 730).cast("int"))).alias(
            "data_cadastro"
        ),
    )
    ifirst, ilast = _pick(seed, "inome", k, FIRST_NAMES), _pick(seed, "isobrenome", k, LAST_NAMES)
    specialty = _pick(seed, "especialidade", k, SPECIALTIES)
    bio = F.format_string(
        "Especialista em %s com %d anos de experiência.", specialty, draw(seed, "anos", k, 2, 30)
    )
    instrutores = instructor_keys.select(
        k.cast("long").alias("id"),
        F.concat_ws(" ", ifirst, ilast).alias("nome"),
        F.lower(F.format_string("instrutor.%d@exemplo.com.br", k)).alias("email"),
        specialty.alias("especialidade"),
        F.when(draw(seed, "tem_bio", k, 0, 3) > 0, F.substring(bio, 1, 180)).alias("biografia"),
    )
    return alunos, instrutores


def _numbered(df: DataFrame, column: str = "_n") -> DataFrame:
    """The rows numbered 1..n by id, for uniform picks by number."""
    return assign_ids(df, ["id"], start=1, id_col=column)


def gen_catalog(
    instrutores: DataFrame,
    n_cursos: int,
    n_categorias: int = 6,
    seed: int = 1,
    as_of: dt.date | str = "2024-08-31",
) -> tuple[DataFrame, DataFrame]:
    """Categories and courses; each course gets a random category and instructor.

    Categories are a seeded shuffle of the eight category names, so their
    count is clamped to 5-8.  A title is a prefix, a capitalized subject and
    the course number; the price is 49.90-499.90 drawn in whole cents;
    8-48 hours; a random level; created 0-365 days before as_of.
    """
    spark = instrutores.sparkSession
    n_cat = max(5, min(len(CATEGORY_NAMES), n_categorias))
    names = spark.createDataFrame([(n,) for n in CATEGORY_NAMES], "nome string")
    categorias = (
        assign_ids(names.withColumn("_ordem", F.xxhash64(F.lit(seed), F.col("nome"))), ["_ordem", "nome"])
        .where(F.col("id") <= n_cat)
        .select("id", "nome", F.concat(F.lit("Cursos de "), F.lower("nome")).alias("descricao"))
    )
    teachers = _numbered(instrutores.select("id")).select(F.col("id").alias("instrutor_id"), "_n")
    n_teachers = teachers.count()
    k = F.col("id")
    cursos = (
        spark.range(1, n_cursos + 1)
        .withColumn("_n", draw(seed, "instrutor", k, 1, max(n_teachers, 1)))
        .join(teachers, "_n")
        .select(
            k.alias("id"),
            F.concat_ws(
                " ", _pick(seed, "prefixo", k, TITLE_PREFIXES), F.initcap(_pick(seed, "tema", k, TITLE_WORDS)),
                k.cast("string"),
            ).alias("titulo"),
            F.when(draw(seed, "tem_descricao", k, 0, 9) > 2, F.lit("Aprenda passo a passo.")).alias("descricao"),
            draw(seed, "categoria", k, 1, n_cat).alias("categoria_id"),
            "instrutor_id",
            (draw(seed, "preco", k, 4990, 49990).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("preco"),
            draw(seed, "horas", k, 8, 48).cast("int").alias("carga_horaria"),
            _pick(seed, "nivel", k, NIVEIS).alias("nivel"),
            _moment_in_day(seed, "hora", k, F.date_sub(F.lit(as_date(as_of)), draw(seed, "criacao", k, 0, 365).cast("int"))).alias(
                "data_criacao"
            ),
        )
    )
    return categorias, cursos


def gen_curriculum(
    cursos: DataFrame, seed: int = 1, modules: tuple[int, int] = (3, 5), lessons: tuple[int, int] = (3, 6)
) -> tuple[DataFrame, DataFrame]:
    """Numbered modules per course and numbered lessons per module.

    Ids are arithmetic (parent id x 10 + position), so no numbering job is
    needed; positions start at 1 and appear in the titles.  A lesson lasts
    5-45 minutes and has a random type.
    """
    if modules[1] > 9 or lessons[1] > 9:
        raise ValueError("at most 9 modules per course and 9 lessons per module")
    c = F.col("curso_id")
    modulos = (
        cursos.select(F.col("id").alias("curso_id"))
        .withColumn("_n", draw(seed, "modulos", c, *modules))
        .where(F.col("_n") > 0)
        .select("curso_id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("ordem"))
        .select(
            (c * 10 + F.col("ordem")).alias("id"),
            "curso_id",
            F.format_string("Módulo %d", F.col("ordem")).alias("titulo"),
            F.col("ordem").cast("smallint").alias("ordem"),
            F.lit(None).cast("string").alias("descricao"),
        )
    )
    m = F.col("modulo_id")
    aulas = (
        modulos.select(F.col("id").alias("modulo_id"), F.col("ordem").alias("_modulo"))
        .withColumn("_n", draw(seed, "aulas", m, *lessons))
        .where(F.col("_n") > 0)
        .select("modulo_id", "_modulo", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("ordem"))
        .withColumn("id", m * 10 + F.col("ordem"))
        .select(
            "id",
            "modulo_id",
            F.format_string("Aula %d.%d", F.col("_modulo"), F.col("ordem")).alias("titulo"),
            F.col("ordem").cast("smallint").alias("ordem"),
            draw(seed, "duracao", F.col("id"), 5, 45).cast("smallint").alias("duracao_minutos"),
            _pick(seed, "tipo", F.col("id"), TIPOS_AULA).alias("tipo"),
        )
    )
    return modulos, aulas


def gen_enrollments(
    alunos: DataFrame, cursos: DataFrame, n: int, seed: int = 1, as_of: dt.date | str = "2024-08-31"
) -> DataFrame:
    """Up to ``n`` distinct (student, course) enrollments.

    6n random pairs are drawn; the first ``n`` distinct ones (by draw order)
    are kept, so fewer come back when pairs repeat.  Started 0-240 days
    before as_of; 45% completed (7-120 days later), 35% active, 20%
    cancelled; the amount paid is the price less a whole-percent discount of
    0-20%, rounded half-even.
    """
    spark = alunos.sparkSession
    students = _numbered(alunos.select("id")).select(F.col("id").alias("aluno_id"), F.col("_n").alias("_a"))
    courses = _numbered(cursos.select("id", "preco")).select(F.col("id").alias("curso_id"), "preco", F.col("_n").alias("_c"))
    n_students, n_courses = students.count(), courses.count()
    t = F.col("id")
    for drawn in (2 * n, 6 * n):  # the later pairs matter only when the earlier ones repeat a lot
        attempts = spark.range(drawn).select(
            t.alias("tentativa"),
            draw(seed, "aluno", t, 1, max(n_students, 1)).alias("_a"),
            draw(seed, "curso", t, 1, max(n_courses, 1)).alias("_c"),
        )
        named = spread(spread(attempts, "_a", rows=drawn).join(students, "_a"), "_c", rows=drawn).join(courses, "_c")
        first = spread(named, "aluno_id", "curso_id", rows=drawn).groupBy("aluno_id", "curso_id").agg(
            F.min("tentativa").alias("tentativa"), F.first("preco").alias("preco")
        ).checkpoint()
        if first.count() >= n:
            break
    kept = assign_ids(first, ["tentativa"]).where(F.col("id") <= n)
    k = F.col("id")
    u = draw_unit(seed, "status", k)
    status = F.when(u < 0.45, F.lit("concluida")).when(u < 0.80, F.lit("ativa")).otherwise(F.lit("cancelada"))
    start = F.date_sub(F.lit(as_date(as_of)), draw(seed, "inicio", k, 0, 240).cast("int"))
    discount = draw(seed, "desconto", k, 0, 20)
    return kept.select(
        k.alias("id"),
        "aluno_id",
        "curso_id",
        start.alias("data_matricula"),
        F.when(status == "concluida", F.date_add(start, draw(seed, "duracao", k, 7, 120).cast("int"))).alias(
            "data_conclusao"
        ),
        status.alias("status"),
        F.bround(F.col("preco") * (F.lit(100) - discount) / 100, 2).cast("decimal(10,2)").alias("valor_pago"),
    )


def gen_progress(matriculas: DataFrame, modulos: DataFrame, aulas: DataFrame, seed: int = 1) -> DataFrame:
    """3 to min(10, L) distinct lessons of its course per enrollment (all of them when L < 3).

    Lessons are sampled without replacement by sorting the course's lessons
    on a hash per enrollment.  Each course's lessons are one list, bounded by
    its curriculum and written out first: joined once as a stored table, a
    course with a large share of all enrollments can be split over tasks.
    Minutes watched run from 0 to the lesson length; a lesson is completed
    only when fully watched and the enrollment is not cancelled, at 00:00 UTC
    1-90 days after enrolling.
    """
    shared_root(aulas.sparkSession)
    lessons = (
        aulas.select(F.col("id").alias("aula_id"), "modulo_id", "duracao_minutos")
        .join(modulos.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id")
        .groupBy("curso_id")
        .agg(F.collect_list(F.struct("aula_id", "duracao_minutos")).alias("_aulas"))
        .checkpoint()
    )
    enrolled = distinct_ids(matriculas, "curso_id", "status", "data_matricula").select(
        F.col("id").alias("matricula_id"), "curso_id", "status", "data_matricula"
    )
    m, n = F.col("matricula_id"), F.size("_aulas")
    wanted = F.when(n < 3, n).otherwise(
        F.lit(3) + F.pmod(F.xxhash64(F.lit(seed), F.lit("quantas"), m), F.least(n, F.lit(10)) - 2)
    )
    shuffled = F.sort_array(F.transform("_aulas", lambda a: F.struct(
        F.xxhash64(F.lit(seed), m, a["aula_id"]), a["aula_id"].alias("aula_id"), a["duracao_minutos"].alias("duracao_minutos")
    )))
    picked = enrolled.join(lessons, "curso_id").select(
        "matricula_id", "status", "data_matricula", F.posexplode(F.slice(shuffled, F.lit(1), wanted.cast("int"))).alias("_r", "_aula")
    ).select("matricula_id", "status", "data_matricula", (F.col("_r") + 1).alias("_r"), "_aula.aula_id", "_aula.duracao_minutos")
    key = m * 100 + F.col("_r")
    watched = F.pmod(F.xxhash64(F.lit(seed), F.lit("minutos"), key), F.col("duracao_minutos") + 1).cast("int")
    done = (watched == F.col("duracao_minutos")) & (F.col("status") != "cancelada")
    return picked.select(
        key.alias("id"),
        "matricula_id",
        "aula_id",
        done.alias("concluida"),
        F.when(done, utc_midnight(F.date_add("data_matricula", draw(seed, "dias", key, 1, 90).cast("int")))).alias(
            "data_conclusao"
        ),
        watched.alias("tempo_assistido_minutos"),
    )


def gen_reviews(
    matriculas: DataFrame,
    existing: DataFrame,
    next_id: int,
    seed: int = 1,
    as_of: dt.date | str = "2024-08-31",
) -> DataFrame:
    """One new review per completed enrollment that has none yet.

    Ids continue from ``next_id`` in matricula_id order; rating 1-5; a short
    comment or NULL; dated at 00:00 UTC 0-60 days after completion (after
    as_of when the completion date is missing).  Running it again on the
    result adds nothing.
    """
    completed = (
        matriculas.where(F.col("status") == "concluida")
        .select("id", "curso_id", "data_conclusao")
        .distinct()
        .select(F.col("id").alias("matricula_id"), "curso_id", "data_conclusao")
        .join(existing.select("matricula_id"), "matricula_id", "left_anti")
    )
    numbered = assign_ids(completed, ["matricula_id"], start=next_id)
    m = F.col("matricula_id")
    base_day = F.coalesce(F.col("data_conclusao"), F.lit(as_date(as_of)))
    return numbered.select(
        "id",
        "matricula_id",
        "curso_id",
        draw(seed, "nota", m, 1, 5).cast("smallint").alias("nota"),
        F.when(draw(seed, "tem_comentario", m, 0, 9) > 2, _pick(seed, "comentario", m, COMMENTS)).alias("comentario"),
        utc_midnight(F.date_add(base_day, draw(seed, "dias", m, 0, 60).cast("int"))).alias("data_avaliacao"),
    )
