"""The standard reports on the hand-made dataset, including their sort order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import GOLDEN_ROWS, make_db, rows
from lectern.operators import insights

D = Decimal


def test_student_transcript_takes_latest_review(spark):
    reviews = GOLDEN_ROWS["avaliacoes"] + [(9, 1, 1, 2, "mudou de ideia", GOLDEN_ROWS["avaliacoes"][0][5])]
    db = make_db(spark, avaliacoes=reviews)
    got = {r["matricula_id"]: r["nota"] for r in insights.student_transcript(db).collect()}
    assert got[1] == 2 and got[4] is None and got[5] == 4


def test_student_transcript_unknown_course_has_null_completion(spark):
    enrollments = GOLDEN_ROWS["matriculas"] + [(8, 4, 99, GOLDEN_ROWS["matriculas"][0][3], None, "ativa", D("1.00"))]
    db = make_db(spark, matriculas=enrollments)
    row = insights.student_transcript(db).where(F.col("matricula_id") == 8).first()
    assert row["titulo"] is None and row["perc_conclusao"] is None


def test_review_lag_median_equals_a_brute_force_one(spark):
    """Exact medians from the per-day histogram, against statistics.median on the raw lags."""
    import datetime as dt
    import random
    import statistics

    from conftest import d, ts

    rnd = random.Random(11)
    enrollments, reviews, lags = [], [], {}
    rid = 0
    for mid in range(1, 401):
        course = 1 if mid <= 300 else rnd.randint(2, 6)
        done = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        status = "concluida" if mid % 9 else "ativa"
        enrollments.append((mid, mid, course, d("2023-06-01"), done, status, Decimal("10.00")))
        for _ in range(rnd.randint(0, 2)):
            rid += 1
            lag = rnd.randint(-3, 60)
            when = dt.datetime.combine(done + dt.timedelta(days=lag), dt.time(23, 59)).replace(tzinfo=dt.timezone.utc)
            review_course = course if rid % 13 else course + 100
            row = (rid, mid, review_course, 5, None, when)
            reviews.append(row)
            if rid % 17 == 0:
                reviews.append(row)  # an identical copy counts once
            if status == "concluida" and review_course == course:
                lags.setdefault(course, []).append(lag)
    reviews.append((rid + 1, 1, 1, 5, None, None))  # no date: not counted
    db = make_db(spark, matriculas=enrollments, avaliacoes=reviews)
    got = {r["curso_id"]: (r["avaliacoes"], r["mediana_dias"], r["min_dias"], r["max_dias"])
           for r in insights.review_lag(db).collect()}
    expected = {c: (len(v), Decimal(str(statistics.median(v))).quantize(Decimal("0.1")), min(v), max(v))
                for c, v in lags.items()}
    assert got == expected
    assert any(v[1] % 1 for v in got.values()) and min(v[2] for v in got.values()) < 0


def test_category_mix_shares_add_up_per_student(golden):
    result = insights.category_mix_by_student(golden).collect()
    per_student = {}
    for r in result:
        per_student.setdefault(r["aluno_id"], []).append(r)
    for shares in per_student.values():
        assert {r["categorias"] for r in shares} == {len(shares)}
        paid = [r["perc_faturamento"] for r in shares if r["perc_faturamento"] is not None]
        if paid:
            assert abs(sum(paid) - 100) <= Decimal("0.01") * len(paid)


def test_median_days_with_a_hot_group_equals_brute_force(spark):
    """One group holds most rows, spread over many partitions; NULL values are ignored."""
    import random
    import statistics

    from lectern.operators.medians import median_days

    rnd = random.Random(5)
    data = [(1 if i % 4 else rnd.randint(2, 9), rnd.randint(-30, 400) if i % 50 else None) for i in range(20000)]
    df = spark.createDataFrame(data, "g long, v int").repartition(16)
    got = {r["g"]: (r["n"], r["mediana_dias"], r["min_dias"], r["max_dias"]) for r in median_days(df, "g", "v", "n").collect()}
    groups = {}
    for g, v in data:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {g: (len(v), Decimal(str(statistics.median(v))).quantize(Decimal("0.1")), min(v), max(v))
                for g, v in groups.items()}
    assert got == expected


def test_repeat_enrollments_with_a_hot_student_equals_brute_force(spark):
    """One student holds most enrollments, several on the same day; results equal a brute-force count."""
    import datetime as dt
    import random

    rnd = random.Random(3)
    start = dt.date(2024, 1, 1)
    enrollments = []
    for mid in range(1, 3001):
        student = 1 if mid <= 2000 else rnd.randint(2, 200)
        when = start + dt.timedelta(days=rnd.randint(0, 700) if student == 1 else rnd.randint(0, 400))
        enrollments.append((mid, student, 1, when, None, "ativa", Decimal("1.00")))
    enrollments.append((3001, None, 1, start, None, "ativa", Decimal("1.00")))  # no student: left out
    enrollments.append(enrollments[5])  # an identical copy counts once
    db = make_db(spark, matriculas=enrollments)
    got = {r["mes"]: (r["matriculas"], r["seguidas_90d"]) for r in insights.repeat_enrollments(db).collect()}
    unique = {r[0]: r for r in enrollments if r[1] is not None}
    dates = {}
    for _, student, _, when, *_ in unique.values():
        dates.setdefault(student, []).append(when)
    expected = {}
    for _, student, _, when, *_ in unique.values():
        later = [x for x in dates[student] if x > when]
        month = when.strftime("%Y-%m")
        n, r = expected.get(month, (0, 0))
        expected[month] = (n + 1, r + (1 if later and (min(later) - when).days <= 90 else 0))
    assert got == expected
