"""Further reports: transcripts, scorecards, course health, lesson and duration
statistics, monthly revenue, and data-quality findings that the rules allow
but the business wants to see (status/date disagreements, payment anomalies,
future-dated rows, reviews without completion, duplicate e-mail groups,
progress on another course's lesson, completion above 100%).

Same conventions as :mod:`lectern.operators.reports`; each report has a
DuckDB statement (``*_SQL``) stating the same result.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date, distinct_ids, is_not, is_revenue, month_text, ratio2, utc_instant
from lectern.operators import facts
from lectern.operators.medians import median_days
from lectern.operators.ordered import min_after_in_group
from lectern.operators.reports import course_completion_rates, ratio2_sql
from lectern.sources.tables import Tables

def _money(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(Decimal("0.00"))).cast("decimal(20,2)")


def _count(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


# ---------------------------------------------------------------- per student


def student_transcript(db: Tables) -> DataFrame:
    """Every enrollment of every existing student with course, dates, completion and rating.

    perc_conclusao is NULL when the course is unknown or has no lessons; nota
    is from the enrollment's review with the highest id.
    """
    latest_review = db.avaliacoes.groupBy("matricula_id").agg(
        F.max_by("nota", "id").alias("nota")
    )
    return (
        facts.enrollments(db, "aluno_id", "curso_id", "status", "data_matricula", "data_conclusao")
        .select(
            F.col("id").alias("matricula_id"), "aluno_id", "curso_id", "status", "data_matricula", "data_conclusao"
        )
        .join(db.alunos.select(F.col("id").alias("aluno_id"), "nome"), "aluno_id")
        .join(facts.course_sizes(db), "curso_id", "left")
        .join(facts.completed_per_enrollment(db), "matricula_id", "left")
        .join(latest_review, "matricula_id", "left")
        .select(
            "matricula_id", "aluno_id", "nome", "curso_id", "titulo", "status", "data_matricula", "data_conclusao",
            ratio2(F.coalesce("concluidas", F.lit(0)) * 100, "aulas").alias("perc_conclusao"),
            "nota",
        )
    )


STUDENT_TRANSCRIPT_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM matriculas),
tot AS (SELECT mo.curso_id, count(DISTINCT a.id) AS total FROM aulas a JOIN modulos mo ON mo.id = a.modulo_id GROUP BY 1),
done AS (SELECT matricula_id, count(DISTINCT id) AS d FROM progresso_aulas WHERE concluida GROUP BY 1),
rv AS (SELECT matricula_id, arg_max(nota, id) AS nota FROM avaliacoes GROUP BY 1)
SELECT m.id AS matricula_id, m.aluno_id, al.nome, m.curso_id, c.titulo, m.status, m.data_matricula, m.data_conclusao,
       {ratio2_sql('100 * coalesce(done.d, 0)', 'tot.total')} AS perc_conclusao, rv.nota
FROM m JOIN alunos al ON al.id = m.aluno_id
LEFT JOIN cursos c ON c.id = m.curso_id
LEFT JOIN tot ON tot.curso_id = c.id
LEFT JOIN done ON done.matricula_id = m.id
LEFT JOIN rv ON rv.matricula_id = m.id
"""


def student_summary(db: Tables) -> DataFrame:
    """Per student: enrollments, completions, cancellations, amount paid, latest enrollment."""
    per_student = (
        facts.enrollments(db, "aluno_id", "status", "valor_pago", "data_matricula")
        .groupBy(F.col("aluno_id").alias("id"))
        .agg(
            F.count("*").alias("matriculas"),
            F.count_if(F.col("status") == "concluida").alias("concluidas"),
            F.count_if(F.col("status") == "cancelada").alias("canceladas"),
            F.sum(F.when(is_revenue(), F.col("valor_pago"))).alias("total_pago"),
            F.max("data_matricula").alias("ultima_matricula"),
        )
    )
    return db.alunos.select("id", "nome").join(per_student, "id", "left").select(
        "id", "nome", _count("matriculas").alias("matriculas"), _count("concluidas").alias("concluidas"),
        _count("canceladas").alias("canceladas"), _money("total_pago").alias("total_pago"), "ultima_matricula",
    )


STUDENT_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM matriculas),
s AS (SELECT aluno_id, count(*) AS n, count(*) FILTER (WHERE status = 'concluida') AS c,
             count(*) FILTER (WHERE status = 'cancelada') AS x,
             sum(valor_pago) FILTER (WHERE status IS DISTINCT FROM 'cancelada') AS pago,
             max(data_matricula) AS ultima
      FROM m GROUP BY aluno_id)
SELECT a.id, a.nome, CAST(coalesce(s.n, 0) AS BIGINT) AS matriculas, CAST(coalesce(s.c, 0) AS BIGINT) AS concluidas,
       CAST(coalesce(s.x, 0) AS BIGINT) AS canceladas, CAST(coalesce(s.pago, 0) AS DECIMAL(20,2)) AS total_pago,
       s.ultima AS ultima_matricula
FROM alunos a LEFT JOIN s ON s.aluno_id = a.id
"""

# ---------------------------------------------------------------- progress findings


def cross_course_progress(db: Tables) -> DataFrame:
    """Progress rows on a lesson of another course than the enrollment's."""
    owners = facts.enrollments(db, "curso_id").select(
        F.col("id").alias("matricula_id"), F.col("curso_id").alias("curso_matricula")
    )
    lesson_course = facts.lesson_course(db).withColumnRenamed("curso_id", "curso_aula")
    return (
        facts.progress(db, "matricula_id", "aula_id")
        .join(lesson_course, "aula_id")
        .join(owners, "matricula_id")
        .where(F.col("curso_matricula") != F.col("curso_aula"))
        .select("id", "matricula_id", "aula_id", "curso_matricula", "curso_aula")
    )


CROSS_COURSE_PROGRESS_SQL = """
SELECT DISTINCT p.id, p.matricula_id, p.aula_id, m.curso_id AS curso_matricula, mo.curso_id AS curso_aula
FROM progresso_aulas p
JOIN (SELECT DISTINCT id, curso_id FROM matriculas) m ON m.id = p.matricula_id
JOIN aulas a ON a.id = p.aula_id
JOIN modulos mo ON mo.id = a.modulo_id
WHERE m.curso_id <> mo.curso_id
"""


def completion_over_full(db: Tables) -> DataFrame:
    """Enrollments with more completed lessons than their course has (equality excluded)."""
    return (
        facts.enrollments(db, "curso_id")
        .select(F.col("id").alias("matricula_id"), "curso_id")
        .join(facts.lessons_per_course(db), "curso_id")
        .join(facts.completed_per_enrollment(db), "matricula_id")
        .where(F.col("concluidas") > F.col("aulas"))
        .select("matricula_id", "curso_id", "concluidas", F.col("aulas").alias("total_aulas"))
    )


COMPLETION_OVER_FULL_SQL = """
WITH m AS (SELECT DISTINCT id, curso_id FROM matriculas),
tot AS (SELECT mo.curso_id, count(DISTINCT a.id) AS total FROM aulas a JOIN modulos mo ON mo.id = a.modulo_id GROUP BY 1),
done AS (SELECT matricula_id, count(DISTINCT id) AS d FROM progresso_aulas WHERE concluida GROUP BY 1)
SELECT m.id AS matricula_id, m.curso_id, CAST(done.d AS BIGINT) AS concluidas, CAST(tot.total AS BIGINT) AS total_aulas
FROM m JOIN tot ON tot.curso_id = m.curso_id JOIN done ON done.matricula_id = m.id
WHERE done.d > tot.total
"""


def lesson_completion_counts(db: Tables) -> DataFrame:
    """Per lesson: distinct progress rows, completed rows and minutes watched.

    The welcome lesson holds a large share of all progress; the per-lesson
    aggregation is partial, so each task combines its own rows for it before
    the shuffle.
    """
    per_lesson = (
        facts.progress(db, "aula_id", "concluida", "tempo_assistido_minutos")
        .groupBy("aula_id")
        .agg(
            F.count("*").alias("registros"),
            F.count_if(F.col("concluida")).alias("concluidos"),
            F.sum(F.col("tempo_assistido_minutos").cast("long")).alias("minutos"),
        )
    )
    return (
        db.aulas.select(F.col("id").alias("aula_id"), "modulo_id")
        .join(db.modulos.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id", "left")
        .join(per_lesson, "aula_id", "left")
        .select("aula_id", "curso_id", _count("registros").alias("registros"),
                _count("concluidos").alias("concluidos"), _count("minutos").alias("minutos"))
    )


LESSON_COMPLETION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM progresso_aulas),
s AS (SELECT aula_id, count(*) AS n, count(*) FILTER (WHERE concluida) AS c, sum(tempo_assistido_minutos) AS m
      FROM p GROUP BY aula_id)
SELECT a.id AS aula_id, mo.curso_id, CAST(coalesce(s.n, 0) AS BIGINT) AS registros,
       CAST(coalesce(s.c, 0) AS BIGINT) AS concluidos, CAST(coalesce(s.m, 0) AS BIGINT) AS minutos
FROM aulas a LEFT JOIN modulos mo ON mo.id = a.modulo_id LEFT JOIN s ON s.aula_id = a.id
"""


def course_duration_summary(db: Tables) -> DataFrame:
    """Per course: modules, lessons and total lesson minutes (0 when missing)."""
    modules = db.modulos.groupBy("curso_id").agg(F.count("*").alias("modulos"))
    lessons = (
        db.aulas.select("modulo_id", "duracao_minutos")
        .join(db.modulos.select(F.col("id").alias("modulo_id"), "curso_id"), "modulo_id")
        .groupBy("curso_id")
        .agg(F.count("*").alias("aulas"), F.sum(F.col("duracao_minutos").cast("long")).alias("minutos_total"))
    )
    return (
        db.cursos.select(F.col("id").alias("curso_id"), "titulo")
        .join(modules, "curso_id", "left")
        .join(lessons, "curso_id", "left")
        .select("curso_id", "titulo", _count("modulos").alias("modulos"), _count("aulas").alias("aulas"),
                _count("minutos_total").alias("minutos_total"))
    )


COURSE_DURATION_SUMMARY_SQL = """
WITH mo AS (SELECT curso_id, count(*) AS n FROM modulos GROUP BY 1),
a AS (SELECT m.curso_id, count(*) AS n, sum(a.duracao_minutos) AS mins
      FROM aulas a JOIN modulos m ON m.id = a.modulo_id GROUP BY 1)
SELECT c.id AS curso_id, c.titulo, CAST(coalesce(mo.n, 0) AS BIGINT) AS modulos,
       CAST(coalesce(a.n, 0) AS BIGINT) AS aulas, CAST(coalesce(a.mins, 0) AS BIGINT) AS minutos_total
FROM cursos c LEFT JOIN mo ON mo.curso_id = c.id LEFT JOIN a ON a.curso_id = c.id
"""

# ---------------------------------------------------------------- revenue over time and by owner


def monthly_revenue(db: Tables) -> DataFrame:
    """Revenue and qualifying enrollments per enrollment month, any year."""
    return (
        facts.enrollments(db, "status", "valor_pago", "data_matricula")
        .where(is_revenue())
        .groupBy(month_text("data_matricula").alias("mes"))
        .agg(F.sum("valor_pago").cast("decimal(20,2)").alias("receita"), F.count("*").alias("matriculas"))
        .orderBy("mes")
    )


MONTHLY_REVENUE_SQL = """
SELECT strftime(data_matricula, '%Y-%m') AS mes, CAST(sum(valor_pago) AS DECIMAL(20,2)) AS receita,
       CAST(count(*) AS BIGINT) AS matriculas
FROM (SELECT DISTINCT * FROM matriculas) m
WHERE status IS DISTINCT FROM 'cancelada'
GROUP BY mes
"""


def revenue_by_category_month(db: Tables) -> DataFrame:
    """Revenue per category name and enrollment month, over the whole history."""
    per_course_month = (
        facts.enrollments(db, "curso_id", "status", "valor_pago", "data_matricula")
        .where(is_revenue())
        .groupBy("curso_id", month_text("data_matricula").alias("mes"))
        .agg(F.sum("valor_pago").alias("faturamento"))
    )
    return (
        per_course_month.join(db.cursos.select(F.col("id").alias("curso_id"), "categoria_id"), "curso_id")
        .join(db.categorias.select(F.col("id").alias("categoria_id"), F.col("nome").alias("categoria")), "categoria_id")
        .groupBy("categoria", "mes")
        .agg(F.sum("faturamento").cast("decimal(20,2)").alias("faturamento"))
        .orderBy("categoria", "mes")
    )


REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT g.nome AS categoria, strftime(m.data_matricula, '%Y-%m') AS mes,
       CAST(sum(m.valor_pago) AS DECIMAL(20,2)) AS faturamento
FROM (SELECT DISTINCT * FROM matriculas) m
JOIN cursos c ON c.id = m.curso_id
JOIN categorias g ON g.id = c.categoria_id
WHERE m.status IS DISTINCT FROM 'cancelada'
GROUP BY categoria, mes
"""


def category_overview(db: Tables) -> DataFrame:
    """Per category id with courses: courses, enrollments, revenue and mean rating."""
    stats = facts.enrollment_stats_per_course(db).select("curso_id", "matriculas", "faturamento")
    reviews = facts.review_stats_per_course(db)
    per_category = (
        db.cursos.select(F.col("id").alias("curso_id"), "categoria_id")
        .join(stats, "curso_id", "left")
        .join(reviews, "curso_id", "left")
        .groupBy("categoria_id")
        .agg(
            F.count("*").alias("cursos"),
            F.sum("matriculas").alias("matriculas"),
            F.sum("faturamento").alias("faturamento"),
            F.sum("soma_notas").alias("soma_notas"),
            F.sum("avaliacoes").alias("avaliacoes"),
        )
    )
    return (
        db.categorias.select(F.col("id").alias("categoria_id"), F.col("nome").alias("categoria"))
        .join(per_category, "categoria_id")
        .select("categoria_id", "categoria", _count("cursos").alias("cursos"), _count("matriculas").alias("matriculas"),
                _money("faturamento").alias("faturamento"), ratio2("soma_notas", "avaliacoes").alias("media_avaliacoes"))
    )


CATEGORY_OVERVIEW_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM matriculas),
cc AS (SELECT categoria_id, count(*) AS n FROM cursos GROUP BY 1),
mm AS (SELECT c.categoria_id, count(*) AS n,
              sum(m.valor_pago) FILTER (WHERE m.status IS DISTINCT FROM 'cancelada') AS fat
       FROM m JOIN cursos c ON c.id = m.curso_id GROUP BY 1),
rv AS (SELECT c.categoria_id, sum(r.nota) AS s, count(*) AS n FROM avaliacoes r JOIN cursos c ON c.id = r.curso_id GROUP BY 1)
SELECT g.id AS categoria_id, g.nome AS categoria, CAST(cc.n AS BIGINT) AS cursos,
       CAST(coalesce(mm.n, 0) AS BIGINT) AS matriculas, CAST(coalesce(mm.fat, 0) AS DECIMAL(20,2)) AS faturamento,
       {ratio2_sql('rv.s', 'rv.n')} AS media_avaliacoes
FROM categorias g JOIN cc ON cc.categoria_id = g.id
LEFT JOIN mm ON mm.categoria_id = g.id LEFT JOIN rv ON rv.categoria_id = g.id
"""


def instructor_scorecard(db: Tables) -> DataFrame:
    """Per instructor id: courses, distinct students, revenue, review count and mean rating."""
    owner = db.cursos.select(F.col("id").alias("curso_id"), "instrutor_id")
    courses = db.cursos.groupBy("instrutor_id").agg(F.count("*").alias("cursos"))
    students = (
        db.matriculas.select("curso_id", "aluno_id").distinct()
        .join(owner, "curso_id")
        .groupBy("instrutor_id")
        .agg(F.count_distinct("aluno_id").alias("alunos_total"))
    )
    money = (
        facts.enrollment_stats_per_course(db).select("curso_id", "faturamento")
        .join(owner, "curso_id")
        .groupBy("instrutor_id")
        .agg(F.sum("faturamento").alias("faturamento"))
    )
    reviews = (
        facts.review_stats_per_course(db)
        .join(owner, "curso_id")
        .groupBy("instrutor_id")
        .agg(F.sum("soma_notas").alias("soma_notas"), F.sum("avaliacoes").alias("avaliacoes"))
    )
    return (
        db.instrutores.select(F.col("id").alias("instrutor_id"), F.col("nome").alias("instrutor"))
        .join(courses, "instrutor_id", "left")
        .join(students, "instrutor_id", "left")
        .join(money, "instrutor_id", "left")
        .join(reviews, "instrutor_id", "left")
        .select("instrutor_id", "instrutor", _count("cursos").alias("cursos"), _count("alunos_total").alias("alunos_total"),
                _money("faturamento").alias("faturamento"), _count("avaliacoes").alias("avaliacoes"),
                ratio2("soma_notas", "avaliacoes").alias("media_avaliacoes"))
    )


INSTRUCTOR_SCORECARD_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM matriculas),
cc AS (SELECT instrutor_id, count(*) AS n FROM cursos GROUP BY 1),
st AS (SELECT c.instrutor_id, count(DISTINCT m.aluno_id) AS n,
              sum(m.valor_pago) FILTER (WHERE m.status IS DISTINCT FROM 'cancelada') AS fat
       FROM m JOIN cursos c ON c.id = m.curso_id GROUP BY 1),
rv AS (SELECT c.instrutor_id, sum(r.nota) AS s, count(*) AS n FROM avaliacoes r JOIN cursos c ON c.id = r.curso_id GROUP BY 1)
SELECT i.id AS instrutor_id, i.nome AS instrutor, CAST(coalesce(cc.n, 0) AS BIGINT) AS cursos,
       CAST(coalesce(st.n, 0) AS BIGINT) AS alunos_total, CAST(coalesce(st.fat, 0) AS DECIMAL(20,2)) AS faturamento,
       CAST(coalesce(rv.n, 0) AS BIGINT) AS avaliacoes, {ratio2_sql('rv.s', 'rv.n')} AS media_avaliacoes
FROM instrutores i LEFT JOIN cc ON cc.instrutor_id = i.id
LEFT JOIN st ON st.instrutor_id = i.id LEFT JOIN rv ON rv.instrutor_id = i.id
"""


def course_health(db: Tables) -> DataFrame:
    """Per course with lessons: size, enrollments, students, revenue, rating and completion rate."""
    stats = facts.enrollment_stats_per_course(db).select("curso_id", "alunos", "faturamento")
    return (
        course_completion_rates(db)
        .join(db.cursos.select(F.col("id").alias("curso_id"), "titulo"), "curso_id")
        .join(stats, "curso_id", "left")
        .join(facts.review_stats_per_course(db), "curso_id", "left")
        .select(
            "curso_id", "titulo", F.col("aulas").cast("long").alias("aulas"), _count("matriculas").alias("matriculas"),
            _count("alunos").alias("alunos"), _money("faturamento").alias("faturamento"),
            ratio2("soma_notas", "avaliacoes").alias("media_avaliacoes"),
            ratio2(F.col("concluidas") * 100, "denominador").alias("taxa_perc"),
        )
    )


COURSE_HEALTH_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM matriculas),
l AS (SELECT mo.curso_id, count(DISTINCT a.id) AS l FROM aulas a JOIN modulos mo ON mo.id = a.modulo_id GROUP BY 1),
e AS (SELECT curso_id, count(*) AS e, count(DISTINCT aluno_id) AS s,
             sum(valor_pago) FILTER (WHERE status IS DISTINCT FROM 'cancelada') AS fat FROM m GROUP BY 1),
k AS (SELECT m.curso_id, count(DISTINCT p.id) AS k FROM progresso_aulas p JOIN m ON m.id = p.matricula_id
      WHERE p.concluida GROUP BY 1),
rv AS (SELECT curso_id, sum(nota) AS s, count(*) AS n FROM avaliacoes GROUP BY 1)
SELECT c.id AS curso_id, c.titulo, CAST(l.l AS BIGINT) AS aulas, CAST(coalesce(e.e, 0) AS BIGINT) AS matriculas,
       CAST(coalesce(e.s, 0) AS BIGINT) AS alunos, CAST(coalesce(e.fat, 0) AS DECIMAL(20,2)) AS faturamento,
       {ratio2_sql('rv.s', 'rv.n')} AS media_avaliacoes,
       {ratio2_sql('100 * coalesce(k.k, 0)', 'l.l * greatest(coalesce(e.e, 0), 1)')} AS taxa_perc
FROM cursos c JOIN l ON l.curso_id = c.id
LEFT JOIN e ON e.curso_id = c.id LEFT JOIN k ON k.curso_id = c.id LEFT JOIN rv ON rv.curso_id = c.id
"""

# ---------------------------------------------------------------- data-quality findings


def status_date_mismatch(db: Tables) -> DataFrame:
    """Completed enrollments without a date, and dated enrollments that are not completed."""
    problem = (
        F.when((F.col("status") == "concluida") & F.col("data_conclusao").isNull(), F.lit("concluida_sem_data"))
        .when(is_not("status", "concluida") & F.col("data_conclusao").isNotNull(), F.lit("data_sem_conclusao"))
    )
    return (
        facts.enrollments(db, "status", "data_conclusao")
        .select("id", "status", "data_conclusao", problem.alias("problema"))
        .where(F.col("problema").isNotNull())
    )


STATUS_DATE_MISMATCH_SQL = """
SELECT DISTINCT id, status, data_conclusao,
       CASE WHEN status = 'concluida' THEN 'concluida_sem_data' ELSE 'data_sem_conclusao' END AS problema
FROM matriculas
WHERE (status = 'concluida' AND data_conclusao IS NULL)
   OR (status IS DISTINCT FROM 'concluida' AND data_conclusao IS NOT NULL)
"""


def payment_anomalies(db: Tables) -> DataFrame:
    """Enrollments of existing courses paid above the price, or with a negative amount."""
    problems = F.array_compact(
        F.array(
            F.when(F.col("valor_pago") > F.col("preco"), F.lit("acima_do_preco")),
            F.when(F.col("valor_pago") < 0, F.lit("negativo")),
        )
    )
    return (
        facts.enrollments(db, "curso_id", "valor_pago")
        .join(db.cursos.select(F.col("id").alias("curso_id"), "preco"), "curso_id")
        .select("id", "curso_id", "preco", "valor_pago", F.explode(problems).alias("problema"))
    )


PAYMENT_ANOMALIES_SQL = """
WITH m AS (SELECT DISTINCT m.id, m.curso_id, c.preco, m.valor_pago
           FROM matriculas m JOIN cursos c ON c.id = m.curso_id)
SELECT id, curso_id, preco, valor_pago, 'acima_do_preco' AS problema FROM m WHERE valor_pago > preco
UNION ALL
SELECT id, curso_id, preco, valor_pago, 'negativo' AS problema FROM m WHERE valor_pago < 0
"""

# (table, column, kind) of every date or time column checked for future values.
DATED_COLUMNS = (
    ("alunos", "data_nascimento", "date"),
    ("alunos", "data_cadastro", "timestamp"),
    ("cursos", "data_criacao", "timestamp"),
    ("matriculas", "data_matricula", "date"),
    ("matriculas", "data_conclusao", "date"),
    ("progresso_aulas", "data_conclusao", "timestamp"),
    ("avaliacoes", "data_avaliacao", "timestamp"),
)


def future_dated_rows(db: Tables, as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """(tabela, id, coluna) for every value after ``as_of``.

    A date is future when later than ``as_of``; a timestamp when at or after
    00:00 UTC of the next day.  Each table is scanned once.
    """
    day = as_date(as_of)
    next_midnight = utc_instant(day + dt.timedelta(days=1))
    parts = []
    for table in dict.fromkeys(t for t, _, _ in DATED_COLUMNS):
        flags = [
            F.when(F.col(c) > F.lit(day) if kind == "date" else F.col(c) >= next_midnight, F.lit(c))
            for t, c, kind in DATED_COLUMNS
            if t == table
        ]
        parts.append(
            db[table].select(
                F.lit(table).alias("tabela"), "id", F.explode(F.array_compact(F.array(*flags))).alias("coluna")
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


FUTURE_DATED_ROWS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, id, '{c}' AS coluna FROM {t} WHERE "
    + (f"{c} > DATE '2024-08-31'" if kind == "date" else f"{c} >= TIMESTAMPTZ '2024-09-01 00:00:00+00'")
    for t, c, kind in DATED_COLUMNS
) + "\n) f"


def reviews_without_completion(db: Tables) -> DataFrame:
    """Reviews whose enrollment exists but is not exactly 'concluida'."""
    owners = facts.enrollments(db, "status").select(F.col("id").alias("matricula_id"), "status")
    return (
        db.avaliacoes.select("id", "matricula_id")
        .join(owners, "matricula_id")
        .where(is_not("status", "concluida"))
        .select("id", "matricula_id", "status")
    )


REVIEWS_WITHOUT_COMPLETION_SQL = """
SELECT DISTINCT r.id, r.matricula_id, m.status
FROM avaliacoes r JOIN matriculas m ON m.id = r.matricula_id
WHERE m.status IS DISTINCT FROM 'concluida'
"""


def email_duplicate_groups(db: Tables) -> DataFrame:
    """Groups of two or more student ids whose e-mails are equal after lower-casing."""
    pairs = db.alunos.where(F.col("email").isNotNull()).select(
        F.lower("email").alias("email_normalizado"), "id"
    ).distinct()
    # Lists are only built for the few addresses that are shared.
    shared = pairs.groupBy("email_normalizado").agg(F.min("id").alias("_a"), F.max("id").alias("_b")).where("_a <> _b").select("email_normalizado")
    return pairs.join(shared, "email_normalizado", "left_semi").groupBy("email_normalizado").agg(
        F.count("*").alias("qtd"), F.sort_array(F.collect_list("id")).alias("ids"))


EMAIL_DUPLICATE_GROUPS_SQL = """
SELECT lower(email) AS email_normalizado, CAST(count(DISTINCT id) AS BIGINT) AS qtd,
       list_sort(list(DISTINCT id)) AS ids
FROM alunos WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) > 1
"""


# ---------------------------------------------------------------- funnels and cohorts


def course_funnel(db: Tables) -> DataFrame:
    """Per course: enrollments, those with any progress, with a completed lesson, and completed.

    Shows where students drop out.  Progress is reduced to one flag pair per
    enrollment before it meets the enrollments; progress of unknown
    enrollments is ignored.
    """
    flags = db.progresso_aulas.groupBy(F.col("matricula_id").alias("id")).agg(
        F.max(F.col("concluida").cast("int")).alias("_aula_concluida")
    )
    per_course = (
        facts.enrollments(db, "curso_id", "status")
        .join(flags, "id", "left")
        .groupBy("curso_id")
        .agg(
            F.count("*").alias("matriculas"),
            F.count("_aula_concluida").alias("iniciadas"),
            F.count_if(F.col("_aula_concluida") == 1).alias("com_aula_concluida"),
            F.count_if(F.col("status") == "concluida").alias("concluidas"),
        )
    )
    return db.cursos.select(F.col("id").alias("curso_id"), "titulo").join(per_course, "curso_id", "left").select(
        "curso_id", "titulo", *[_count(c).alias(c) for c in ("matriculas", "iniciadas", "com_aula_concluida", "concluidas")]
    )


COURSE_FUNNEL_SQL = """
WITH m AS (SELECT DISTINCT id, curso_id, status FROM matriculas),
p AS (SELECT matricula_id, bool_or(concluida) AS done FROM progresso_aulas GROUP BY matricula_id),
s AS (SELECT m.curso_id, count(*) AS n, count(p.matricula_id) AS started,
             count(*) FILTER (WHERE p.done) AS lesson_done, count(*) FILTER (WHERE m.status = 'concluida') AS done
      FROM m LEFT JOIN p ON p.matricula_id = m.id GROUP BY m.curso_id)
SELECT c.id AS curso_id, c.titulo, CAST(coalesce(s.n, 0) AS BIGINT) AS matriculas,
       CAST(coalesce(s.started, 0) AS BIGINT) AS iniciadas, CAST(coalesce(s.lesson_done, 0) AS BIGINT) AS com_aula_concluida,
       CAST(coalesce(s.done, 0) AS BIGINT) AS concluidas
FROM cursos c LEFT JOIN s ON s.curso_id = c.id
"""

COHORT_DAYS = (30, 90, 180)


def cohort_completion(db: Tables) -> DataFrame:
    """Per enrollment month: enrollments, and those completed within 30, 90 and 180 days.

    A completion counts when the status is exactly 'concluida' and the
    completion date is 0 to N days after the enrollment date.  perc_180d is
    the 180-day share in percent, rounded half away from zero.
    """
    lag_days = F.datediff("data_conclusao", "data_matricula")
    done = (F.col("status") == "concluida") & F.col("data_conclusao").isNotNull() & (lag_days >= 0)
    per_month = (
        facts.enrollments(db, "data_matricula", "data_conclusao", "status")
        .groupBy(month_text("data_matricula").alias("mes"))
        .agg(
            F.count("*").alias("matriculas"),
            *[F.count_if(done & (lag_days <= n)).alias(f"concluidas_{n}d") for n in COHORT_DAYS],
        )
    )
    return per_month.withColumn("perc_180d", ratio2(F.col("concluidas_180d") * 100, "matriculas")).orderBy("mes")


COHORT_COMPLETION_SQL = f"""
WITH m AS (SELECT DISTINCT id, data_matricula, data_conclusao, status FROM matriculas),
x AS (SELECT strftime(data_matricula, '%Y-%m') AS mes, count(*) AS n,
             {", ".join(f"count(*) FILTER (WHERE status = 'concluida' AND data_conclusao IS NOT NULL AND data_conclusao - data_matricula BETWEEN 0 AND {n}) AS c{n}" for n in COHORT_DAYS)}
      FROM m GROUP BY 1)
SELECT mes, CAST(n AS BIGINT) AS matriculas, {", ".join(f"CAST(c{n} AS BIGINT) AS concluidas_{n}d" for n in COHORT_DAYS)},
       {ratio2_sql('100 * c180', 'n')} AS perc_180d
FROM x
"""


def instructor_revenue_monthly(db: Tables) -> DataFrame:
    """Revenue per instructor id and enrollment month, for payout reports.

    Revenue is aggregated per course and month first, then attributed to the
    course's instructor; enrollments of unknown courses drop out.
    """
    per_course_month = (
        facts.enrollments(db, "curso_id", "status", "valor_pago", "data_matricula")
        .where(is_revenue())
        .groupBy("curso_id", month_text("data_matricula").alias("mes"))
        .agg(F.sum("valor_pago").alias("faturamento"), F.count("*").alias("matriculas"))
    )
    return (
        per_course_month.join(db.cursos.select(F.col("id").alias("curso_id"), "instrutor_id"), "curso_id")
        .groupBy("instrutor_id", "mes")
        .agg(F.sum("faturamento").cast("decimal(20,2)").alias("faturamento"), F.sum("matriculas").cast("long").alias("matriculas"))
        .orderBy("instrutor_id", "mes")
    )


INSTRUCTOR_REVENUE_MONTHLY_SQL = """
SELECT c.instrutor_id, strftime(m.data_matricula, '%Y-%m') AS mes,
       CAST(sum(m.valor_pago) AS DECIMAL(20,2)) AS faturamento, CAST(count(*) AS BIGINT) AS matriculas
FROM (SELECT DISTINCT id, curso_id, status, valor_pago, data_matricula FROM matriculas) m
JOIN cursos c ON c.id = m.curso_id
WHERE m.status IS DISTINCT FROM 'cancelada'
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- drop-off, review lag, category mix


def lesson_dropoff(db: Tables) -> DataFrame:
    """Per module: how many of its course's enrollments have progress on any of its lessons.

    Read in module order, the share shows the module where students stop.
    Progress counts only when its enrollment belongs to the module's course.
    Progress is first reduced to distinct (enrollment, module) pairs, so the
    check against the enrollments and the final count are pair-sized, and
    the count per module is a partial aggregation: a module that most
    enrollments reach never sends its raw rows to one task.
    """
    modules = db.modulos.select(F.col("id").alias("modulo_id"), "curso_id", F.col("ordem").alias("ordem_modulo")).distinct()
    owners = facts.enrollments(db, "curso_id").select(F.col("id").alias("matricula_id"), "curso_id")
    reached = (
        db.progresso_aulas.select("matricula_id", "aula_id")
        .join(db.aulas.select(F.col("id").alias("aula_id"), "modulo_id"), "aula_id")
        .select("matricula_id", "modulo_id")
        .distinct()
        .join(modules.select("modulo_id", "curso_id").distinct(), "modulo_id")
        .join(owners, ["matricula_id", "curso_id"], "left_semi")
        .groupBy("modulo_id", "curso_id")
        .agg(F.count("*").alias("com_progresso"))
    )
    per_course = owners.groupBy("curso_id").agg(F.count("*").alias("matriculas"))
    return (
        modules.join(per_course, "curso_id", "left")
        .join(reached, ["modulo_id", "curso_id"], "left")
        .select("curso_id", "modulo_id", "ordem_modulo", _count("matriculas").alias("matriculas"),
                _count("com_progresso").alias("com_progresso"))
        .withColumn("perc_com_progresso", ratio2(F.col("com_progresso") * 100, "matriculas"))
        .orderBy("curso_id", "ordem_modulo", "modulo_id")
    )


LESSON_DROPOFF_SQL = f"""
WITH mo AS (SELECT DISTINCT id AS modulo_id, curso_id, ordem AS ordem_modulo FROM modulos),
m AS (SELECT DISTINCT id, curso_id FROM matriculas),
pairs AS (SELECT DISTINCT p.matricula_id, a.modulo_id FROM progresso_aulas p JOIN aulas a ON a.id = p.aula_id),
r AS (SELECT mc.modulo_id, mc.curso_id, count(*) AS n
      FROM pairs JOIN (SELECT DISTINCT modulo_id, curso_id FROM mo) mc ON mc.modulo_id = pairs.modulo_id
      WHERE EXISTS (SELECT 1 FROM m WHERE m.id = pairs.matricula_id AND m.curso_id = mc.curso_id)
      GROUP BY 1, 2),
e AS (SELECT curso_id, count(*) AS n FROM m GROUP BY 1)
SELECT mo.curso_id, mo.modulo_id, mo.ordem_modulo, CAST(coalesce(e.n, 0) AS BIGINT) AS matriculas,
       CAST(coalesce(r.n, 0) AS BIGINT) AS com_progresso, {ratio2_sql('100 * coalesce(r.n, 0)', 'e.n')} AS perc_com_progresso
FROM mo LEFT JOIN e ON e.curso_id = mo.curso_id
LEFT JOIN r ON r.modulo_id = mo.modulo_id AND r.curso_id = mo.curso_id
"""


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def review_lag(db: Tables) -> DataFrame:
    """Per course: how many days after completing a course students review it.

    Counts each review (by id) that has a date and whose enrollment exists
    for the same course with status 'concluida' and a completion date.  The
    lag is the review's UTC calendar date minus the completion date, so a
    review written before the recorded completion gives a negative lag.

    The median is exact and comes from a per-(course, day) histogram, so a
    course with most of the reviews is never gathered in one task (see
    :func:`lectern.operators.medians.median_days`).  For an even count it is
    the mean of the two middle lags.
    """
    reviews = distinct_ids(db.avaliacoes, "matricula_id", "curso_id", "data_avaliacao").where(
        F.col("data_avaliacao").isNotNull()
    )
    done = (
        facts.enrollments(db, "curso_id", "status", "data_conclusao")
        .where((F.col("status") == "concluida") & F.col("data_conclusao").isNotNull())
        .select(F.col("id").alias("matricula_id"), "curso_id", "data_conclusao")
    )
    lags = reviews.join(done, ["matricula_id", "curso_id"]).select(
        "curso_id", F.datediff(utc_day("data_avaliacao"), "data_conclusao").alias("dias")
    )
    return median_days(lags, "curso_id", "dias", "avaliacoes").orderBy("curso_id")


REVIEW_LAG_SQL = """
WITH r AS (SELECT DISTINCT id, matricula_id, curso_id, data_avaliacao FROM avaliacoes WHERE data_avaliacao IS NOT NULL),
m AS (SELECT DISTINCT id, curso_id, status, data_conclusao FROM matriculas
      WHERE status = 'concluida' AND data_conclusao IS NOT NULL),
l AS (SELECT r.curso_id,
             CAST(floor(epoch(r.data_avaliacao) / 86400) AS BIGINT) - (m.data_conclusao - DATE '1970-01-01') AS dias
      FROM r JOIN m ON m.id = r.matricula_id AND m.curso_id = r.curso_id)
SELECT curso_id, CAST(count(*) AS BIGINT) AS avaliacoes, CAST(quantile_cont(dias, 0.5) AS DECIMAL(12,1)) AS mediana_dias,
       CAST(min(dias) AS INTEGER) AS min_dias, CAST(max(dias) AS INTEGER) AS max_dias
FROM l GROUP BY curso_id
"""


def category_mix_by_student(db: Tables) -> DataFrame:
    """Per student and category: enrollments, revenue, and the category's share of the student's revenue.

    Enrollments of any status count; revenue is valor_pago of those not
    exactly 'cancelada'.  categorias is the number of distinct categories
    the student has enrolled in.  Enrollments of unknown courses drop out.
    Enrollments are reduced to (student, category) pairs by a partial
    aggregation, and the per-student totals come from a window over those
    pairs, whose size per student is bounded by the number of categories.
    """
    pairs = (
        facts.enrollments(db, "aluno_id", "curso_id", "status", "valor_pago")
        .join(db.cursos.select(F.col("id").alias("curso_id"), "categoria_id").distinct(), "curso_id")
        .groupBy("aluno_id", "categoria_id")
        .agg(F.count("*").alias("matriculas"), F.sum(F.when(is_revenue(), F.col("valor_pago"))).alias("_receita"))
        .withColumn("faturamento", _money("_receita"))
    )
    student = Window.partitionBy("aluno_id")
    cents = (F.col("faturamento") * 100).cast("long")
    names = db.categorias.select(F.col("id").alias("categoria_id"), F.col("nome").alias("categoria")).distinct()
    return (
        pairs.select(
            "aluno_id", "categoria_id",
            F.count("categoria_id").over(student).alias("categorias"),
            "matriculas", "faturamento",
            ratio2(cents * 100, F.sum(cents).over(student)).alias("perc_faturamento"),
        )
        .join(names, "categoria_id", "left")
        .select("aluno_id", "categoria_id", "categoria", "categorias", "matriculas", "faturamento", "perc_faturamento")
        .orderBy("aluno_id", "categoria_id")
    )


CATEGORY_MIX_BY_STUDENT_SQL = """
WITH m AS (SELECT DISTINCT id, aluno_id, curso_id, status, valor_pago FROM matriculas),
c AS (SELECT DISTINCT id, categoria_id FROM cursos),
p AS (SELECT m.aluno_id, c.categoria_id, count(*) AS matriculas,
             CAST(coalesce(sum(m.valor_pago) FILTER (WHERE m.status IS DISTINCT FROM 'cancelada'), 0) AS DECIMAL(20,2)) AS faturamento
      FROM m JOIN c ON c.id = m.curso_id GROUP BY 1, 2),
s AS (SELECT *, CAST(faturamento * 100 AS BIGINT) AS cents,
             count(categoria_id) OVER (PARTITION BY aluno_id) AS categorias,
             sum(CAST(faturamento * 100 AS BIGINT)) OVER (PARTITION BY aluno_id) AS total
      FROM p)
SELECT s.aluno_id, s.categoria_id, n.nome AS categoria, CAST(s.categorias AS BIGINT) AS categorias,
       CAST(s.matriculas AS BIGINT) AS matriculas, s.faturamento,
       CASE WHEN s.total > 0 THEN CAST(CAST(sign(s.cents) * ((200 * abs(s.cents * 100) + s.total) // (2 * s.total)) AS DECIMAL(38,0))
                                  * 0.01 AS DECIMAL(10,2)) END AS perc_faturamento
FROM s LEFT JOIN (SELECT DISTINCT id, nome FROM categorias) n ON n.id = s.categoria_id
"""


def course_completion_time(db: Tables) -> DataFrame:
    """Per course: completed enrollments and the exact median, minimum and maximum days to complete.

    Counts enrollments (one per id) with status 'concluida' and a completion
    date; the time is the completion date minus the enrollment date.  The
    median comes from a per-(course, day) histogram, so a course holding
    most enrollments is never gathered in one task.
    """
    days = (
        facts.enrollments(db, "curso_id", "status", "data_matricula", "data_conclusao")
        .where((F.col("status") == "concluida") & F.col("data_conclusao").isNotNull())
        .select("curso_id", F.datediff("data_conclusao", "data_matricula").alias("dias"))
    )
    return median_days(days, "curso_id", "dias", "concluidas").orderBy("curso_id")


COURSE_COMPLETION_TIME_SQL = """
WITH m AS (SELECT DISTINCT id, curso_id, status, data_matricula, data_conclusao FROM matriculas
           WHERE status = 'concluida' AND data_conclusao IS NOT NULL AND data_matricula IS NOT NULL),
l AS (SELECT curso_id, data_conclusao - data_matricula AS dias FROM m)
SELECT curso_id, CAST(count(*) AS BIGINT) AS concluidas, CAST(quantile_cont(dias, 0.5) AS DECIMAL(12,1)) AS mediana_dias,
       CAST(min(dias) AS INTEGER) AS min_dias, CAST(max(dias) AS INTEGER) AS max_dias
FROM l GROUP BY curso_id
"""


def monthly_active_students(db: Tables) -> DataFrame:
    """Per month: students and enrollments that completed at least one lesson, and lessons completed.

    The month is the UTC calendar month of the lesson's completion time.
    Completed progress is reduced to one row per (enrollment, month) before
    it meets the enrollments, so that join is enrollment-sized; progress of
    unknown enrollments drops out.  The distinct-student count is exact.
    """
    per_enrollment = (
        facts.progress(db, "matricula_id", "concluida", "data_conclusao")
        .where(F.col("concluida") & F.col("data_conclusao").isNotNull())
        .groupBy("matricula_id", month_text(utc_day("data_conclusao")).alias("mes"))
        .agg(F.count("*").alias("aulas"))
    )
    owners = facts.enrollments(db, "aluno_id").select(F.col("id").alias("matricula_id"), "aluno_id")
    return (
        per_enrollment.join(owners, "matricula_id")
        .groupBy("mes")
        .agg(
            F.count_distinct("aluno_id").alias("alunos_ativos"),
            F.count_distinct("matricula_id").alias("matriculas_ativas"),
            F.sum("aulas").alias("aulas_concluidas"),
        )
        .orderBy("mes")
    )


MONTHLY_ACTIVE_STUDENTS_SQL = """
WITH p AS (SELECT DISTINCT id, matricula_id, concluida, data_conclusao FROM progresso_aulas
           WHERE concluida AND data_conclusao IS NOT NULL),
pm AS (SELECT matricula_id,
              strftime(DATE '1970-01-01' + CAST(floor(epoch(data_conclusao) / 86400) AS INTEGER), '%Y-%m') AS mes,
              count(*) AS aulas
       FROM p GROUP BY 1, 2),
m AS (SELECT DISTINCT id, aluno_id FROM matriculas)
SELECT pm.mes, CAST(count(DISTINCT m.aluno_id) AS BIGINT) AS alunos_ativos,
       CAST(count(DISTINCT pm.matricula_id) AS BIGINT) AS matriculas_ativas, CAST(sum(pm.aulas) AS BIGINT) AS aulas_concluidas
FROM pm JOIN m ON m.id = pm.matricula_id
GROUP BY pm.mes
"""


REPEAT_WINDOW_DAYS = 90


def repeat_enrollments(db: Tables, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per enrollment month: enrollments, and those followed by the same student's next enrollment within ``days``.

    The next enrollment is the student's earliest one on a strictly later
    date, so several enrollments on one day do not count as repeats of each
    other.  Enrollments without a student or a date are left out.  The next
    date comes from an ordered scan over range partitions (no window per
    student and no pairs within a student), so a student with a large share
    of all enrollments is still split over many tasks.
    """
    rows = (
        facts.enrollments(db, "aluno_id", "data_matricula")
        .where(F.col("aluno_id").isNotNull() & F.col("data_matricula").isNotNull())
        .withColumn("_ordem", F.col("data_matricula").cast("timestamp"))
    )
    scanned = min_after_in_group(rows, "aluno_id", "_ordem", "data_matricula", "_proxima")
    followed = F.datediff("_proxima", "data_matricula") <= days
    return (
        scanned.groupBy(month_text("data_matricula").alias("mes"))
        .agg(F.count("*").alias("matriculas"), F.count_if(followed).alias(f"seguidas_{days}d"))
        .withColumn(f"perc_seguidas_{days}d", ratio2(F.col(f"seguidas_{days}d") * 100, "matriculas"))
        .orderBy("mes")
    )


REPEAT_ENROLLMENTS_SQL = f"""
WITH m AS (SELECT DISTINCT id, aluno_id, data_matricula FROM matriculas
           WHERE aluno_id IS NOT NULL AND data_matricula IS NOT NULL),
n AS (SELECT a.data_matricula,
             (SELECT min(b.data_matricula) FROM m b
              WHERE b.aluno_id = a.aluno_id AND b.data_matricula > a.data_matricula) AS prox
      FROM m a),
g AS (SELECT strftime(data_matricula, '%Y-%m') AS mes, count(*) AS n,
             count(*) FILTER (WHERE prox - data_matricula <= {REPEAT_WINDOW_DAYS}) AS r
      FROM n GROUP BY 1)
SELECT mes, CAST(n AS BIGINT) AS matriculas, CAST(r AS BIGINT) AS seguidas_{REPEAT_WINDOW_DAYS}d,
       {ratio2_sql('100 * r', 'n')} AS perc_seguidas_{REPEAT_WINDOW_DAYS}d
FROM g
"""
