"""Published enrollments and merged accounts, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import d, make_db, rows, ts
from lectern.plans import upkeep
from lectern.sources.published import read_published
from lectern.sources.storage import write_table
from lectern.sources.tables import read_table


def enrollment(id_, aluno, curso, day="2024-01-01", status="ativa", paid="10.00"):
    return (id_, aluno, curso, d(day), None, status, Decimal(paid))


def store(spark, scratch, **tables):
    db = make_db(spark, **tables)
    for name in tables:
        write_table(db[name], scratch, name)
    return scratch


def test_published_parts_keep_odd_statuses_and_are_skipped_by_filters(spark, scratch):
    data = [enrollment(1, 1, 2), enrollment(2, 1, 1, status=""), enrollment(3, 2, 1, status=" "), enrollment(4, 2, 1, status="Ativa"),
            enrollment(5, 3, 1, "2023-12-31"), enrollment(6, 3, 1, "2024-05-01", paid="0.05"), enrollment(7, 3, 1, status="a/b=%.")]
    root = store(spark, scratch, matriculas=[*data, data[0]])
    got = upkeep.publish_enrollments(spark, root, f"{scratch}/out")
    assert sorted(rows(read_published(spark, f"{scratch}/out"))) == data
    parts = defaultdict(list)
    for row in data:
        parts[row[3].year, row[5]].append(row)
    assert sorted(rows(got)) == sorted(
        (*k, len(v), min(r[3] for r in v), max(r[3] for r in v), sum(r[6] for r in v)) for k, v in parts.items())

    active = read_published(spark, f"{scratch}/out", 2024).where("status = 'ativa'")
    assert [r[0] for r in rows(active)] == [6, 1]  # by course, then date
    scan = active._jdf.queryExecution().executedPlan().toString()
    filters = scan[scan.index("PartitionFilters"):scan.index("PushedFilters")]
    assert "(ano#" in filters and "substring(parte#" in filters


def merged(students, enrollments):
    """Accounts and final student of every enrollment, one enrollment at a time."""
    groups = defaultdict(list)
    for id_, email in sorted(students):
        groups[email.lower()].append(id_)
    keeper = {s: g[0] for g in groups.values() for s in g}
    taken = {(s, c) for _, s, c in enrollments if keeper[s] == s}
    owner, counts = {}, {s: [0, 0] for s in keeper if keeper[s] != s}
    for id_, student, course in sorted(enrollments):
        owner[id_] = student
        if keeper[student] != student:
            stays = (keeper[student], course) in taken
            counts[student][stays] += 1
            if not stays:
                taken.add((keeper[student], course))
                owner[id_] = keeper[student]
    return sorted((s, keeper[s], *n, n[1] == 0) for s, n in counts.items()), owner


def test_accounts_with_one_address_become_one(spark, scratch):
    # People and addresses are made up for the test.
    students = [(k, f"{'P' if k % 2 else 'p'}É{k % 4}@example.com") for k in range(1, 13)] + [(20, "alone@example.com")]
    enrollments = [(k, (k * 7) % 12 + 1, k % 5) for k in range(1, 30)] + [(40, 20, 1)]
    root = store(
        spark, scratch, alunos=[(k, "N", e, d("1990-01-01"), ts("2023-01-01")) for k, e in students],
        matriculas=[enrollment(*e) for e in [*enrollments, enrollments[0]]])
    accounts, owner = merged(students, enrollments)
    assert sorted(rows(upkeep.merge_duplicate_students(spark, root, f"{scratch}/out"))) == accounts
    assert dict(rows(read_table(spark, f"{scratch}/out", "matriculas"), "id", "aluno_id")) == owner
    left = {r[0] for r in rows(read_table(spark, f"{scratch}/out", "alunos"), "id")}
    assert left == {k for k, _ in students} - {a[0] for a in accounts if a[4]} and set(owner.values()) <= left
    stayed = spark.read.parquet(f"{scratch}/out/conflitos.parquet")
    assert stayed.count() == sum(a[3] for a in accounts) > 0


@pytest.mark.parametrize("job", [upkeep.publish_enrollments, upkeep.merge_duplicate_students])
def test_empty_tables_give_no_rows(spark, scratch, job):
    root = store(spark, scratch, alunos=[], matriculas=[])
    assert job(spark, root, f"{scratch}/out").count() == 0
