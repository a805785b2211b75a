"""Ids, keyed inserts, deletes with restrict and cascade rules, updates, sign-ups and the change feed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import GOLDEN_ROWS, d, make_db, rows, ts
from lectern.model import IMPORTACAO_ALUNOS, TABLES
from lectern.operators import changes, generate, integrity, intake, maintain

D = Decimal


def _ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id long")


def test_assign_ids_dense_in_order_whatever_the_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    expected = None
    for parts in (1, 3, 17):
        got = maintain.assign_ids(base.repartition(parts), ["k"], start=10, id_col="novo")
        pairs = sorted(rows(got, "k", "novo"))
        assert [n for _, n in pairs] == list(range(10, 5010))
        assert expected is None or pairs == expected
        expected = pairs


def test_apply_defaults_fills_only_omitted_columns(spark):
    now = dt.datetime(2024, 8, 31, 12, tzinfo=dt.timezone.utc)
    given = spark.createDataFrame([(1, 2, 3)], "id long, matricula_id long, aula_id long")
    row = maintain.apply_defaults(given, "progresso_aulas", now).first()
    assert row["concluida"] is False and row["tempo_assistido_minutos"] == 0 and row["data_conclusao"] is None
    explicit = spark.createDataFrame([(1, "Ana", "a@b.co", d("2000-01-01"), None)], TABLES["alunos"].schema)
    assert maintain.apply_defaults(explicit, "alunos", now).first()["data_cadastro"] is None
    omitted = explicit.drop("data_cadastro")
    assert maintain.apply_defaults(omitted, "alunos", now).first()["data_cadastro"] == now.replace(tzinfo=None)


def test_delete_course_blocked_by_enrollments_and_reviews(golden, spark):
    blockers = rows(maintain.delete_blockers(golden, "cursos", _ids(spark, [1])))
    assert sorted(blockers) == [("avaliacoes", 1, 1), ("avaliacoes", 2, 1), ("matriculas", 1, 1), ("matriculas", 2, 1),
                                ("matriculas", 3, 1)]
    with pytest.raises(maintain.DeleteBlocked):
        maintain.delete_cascade(golden, "cursos", _ids(spark, [1]))


def test_delete_course_cascades_to_curriculum(golden, spark):
    changed, removed = maintain.delete_cascade(golden, "cursos", _ids(spark, [4]))
    got = {t: sorted(r[0] for r in rows(df)) for t, df in removed.items()}
    assert got == {"cursos": [4], "modulos": [4], "aulas": [6], "progresso_aulas": []}
    assert changed.aulas.count() == 5 and changed.matriculas.count() == 6


def test_delete_module_cascades_to_lessons_and_progress(golden, spark):
    _, removed = maintain.delete_cascade(golden, "modulos", _ids(spark, [2]))
    assert sorted(r[0] for r in rows(removed["aulas"])) == [2, 3]
    assert sorted(r[0] for r in rows(removed["progresso_aulas"])) == [2, 3, 5]


def test_delete_enrollment_cascades_to_progress_and_reviews(golden, spark):
    changed, removed = maintain.delete_cascade(golden, "matriculas", _ids(spark, [1]))
    assert sorted(r[0] for r in rows(removed["progresso_aulas"])) == [1, 2, 3]
    assert sorted(r[0] for r in rows(removed["avaliacoes"])) == [1]
    assert integrity.validate_all(changed, "2024-08-31").count() == 0


def test_insert_if_absent_is_idempotent(golden, spark):
    new = spark.createDataFrame(
        [(10, 1, 1, 3, None, ts("2024-05-01")), (11, 4, 2, 4, None, ts("2024-05-01")), (12, 4, 2, 1, None, ts("2024-06-01"))],
        TABLES["avaliacoes"].schema,
    )
    table, inserted = maintain.insert_if_absent(golden.avaliacoes, new, ["matricula_id"], ["id"])
    assert rows(inserted, "id") == [(11,)]
    _, again = maintain.insert_if_absent(table, new, ["matricula_id"], ["id"])
    assert again.count() == 0


def test_update_then_full_audit_flags_old_progress(golden, spark):
    shorter = spark.createDataFrame([(1, 5)], "id long, duracao_minutos smallint")
    changed, updated = maintain.update_rows(golden, "aulas", shorter)
    assert rows(updated, "id", "duracao_minutos") == [(1, 5)]
    assert integrity.table_violations(updated, "aulas").count() == 0
    flagged = sorted(r[1] for r in rows(integrity.check_watch_time(changed)))
    assert flagged == [1, 4]


def test_generated_reviews_fill_only_missing_and_rerun_adds_nothing(golden):
    added = generate.gen_reviews(golden.matriculas, golden.avaliacoes, next_id=4, seed=3, as_of="2024-08-31")
    assert rows(added, "id", "matricula_id") == []
    pending = golden.matriculas.union(golden.matriculas.limit(0))
    without_review = golden.avaliacoes.where(F.col("matricula_id") != 5)
    added = generate.gen_reviews(pending, without_review, next_id=4, seed=3, as_of="2024-08-31")
    row = added.first()
    assert (row["id"], row["matricula_id"], row["curso_id"]) == (4, 5, 2) and 1 <= row["nota"] <= 5
    assert dt.datetime(2024, 8, 31) <= row["data_avaliacao"] <= dt.datetime(2024, 10, 30)
    again = generate.gen_reviews(pending, without_review.unionByName(added), next_id=5, seed=3)
    assert again.count() == 0


# ---------------------------------------------------------------- sign-ups

# Made-up sign-up lines: each breaks (or carefully does not break) one rule.
SIGNUPS = [
    (1, "Nova Pessoa", "nova@example.com", "1990-05-17", "2024-01-02 03:04:05"),
    (2, None, "x1@example.com", "1990-05-17", None),
    (3, "   ", "x2@example.com", "1990-05-17", None),
    (4, "n" * 101, "x3@example.com", "1990-05-17", None),
    (5, "Vazio", "", "1990-05-17", None),
    (6, "Formato", "sem-arroba.example.com", "1990-05-17", None),
    (7, "Existente", "ALICE@example.com", "1990-05-17", None),
    (8, "Repetida", "NOVA@example.com", "1990-05-17", None),
    (9, "Data", "x4@example.com", "17/05/1990", None),
    (10, "Data", "x5@example.com", "1990-02-30", None),
    (11, "Data", "x6@example.com", "  ", None),
    (12, "Data", "x7@example.com", "1899-12-31", None),
    (13, "Hora", "x8@example.com", "1990-05-17", "2024-02-30 10:00:00"),
    (14, "Hora", "x9@example.com", "1990-05-17", ""),
    (15, "\t", "ok@example.com", "1900-01-01", None),
]


def test_signup_screening_labels(golden, spark):
    raw = spark.createDataFrame(SIGNUPS, IMPORTACAO_ALUNOS)
    got = {r["linha"]: (r["aceita"], list(r["regras"])) for r in intake.screen_student_signups(raw, golden.alunos).collect()}
    assert got[1] == (True, [])
    assert got[2][1] == ["nome:nulo"] and got[3][1] == ["nome:vazio"] and got[4][1] == ["nome:tamanho"]
    assert got[5][1] == ["email:nulo"] and got[6][1] == ["email:formato"]
    assert got[7][1] == ["email:unico"] and got[8][1] == ["email:unico"]
    assert got[9][1] == ["data_nascimento:tipo"] and got[10][1] == ["data_nascimento:tipo"]
    assert got[11][1] == ["data_nascimento:nulo"] and got[12][1] == ["data_nascimento:faixa"]
    assert got[13][1] == ["data_cadastro:tipo"] and got[14][1] == ["data_cadastro:tipo"]
    assert got[15] == (True, [])
    accepted = rows(intake.accepted_students(raw, golden.alunos, "2024-08-31", next_id=5), "linha", "id", "data_cadastro")
    assert accepted == [(1, 5, dt.datetime(2024, 1, 2, 3, 4, 5)), (15, 6, dt.datetime(2024, 8, 31))]


# ---------------------------------------------------------------- change feed

FEED_SCHEMA = "id long, matricula_id long, aluno_id long, curso_id long, data_matricula date, data_conclusao date, " \
              "status string, valor_pago decimal(10,2), alterado_em timestamp, recebido_em timestamp"


def _feed(spark, entries):
    """Change rows (id, enrollment, status, changed-at hour, received-at hour) on 2024-06-01."""
    out = []
    for cid, mid, status, changed, received in entries:
        out.append((cid, mid, 1, 1, d("2024-01-01"), None, status, D("10.00"),
                    ts(f"2024-06-01T{changed:02d}:00:00"), ts(f"2024-06-01T{received:02d}:00:00")))
    return spark.createDataFrame(out, FEED_SCHEMA)


def test_apply_changes_latest_event_wins(golden, spark):
    feed = _feed(spark, [(1, 4, "concluida", 10, 11), (2, 4, "cancelada", 9, 12), (3, 4, "ativa", 10, 13),
                         (3, 4, "ativa", 10, 13), (4, 99, "ativa", 1, 1)])
    table = {r["id"]: r["status"] for r in changes.apply_enrollment_changes(golden.matriculas, feed).collect()}
    assert table[4] == "ativa"  # same event time as change 1, higher change id
    assert table[99] == "ativa" and table[1] == "concluida" and len(table) == 7


def test_state_as_of_ignores_later_changes(golden, spark):
    feed = _feed(spark, [(1, 4, "concluida", 10, 11), (2, 99, "ativa", 12, 12)])
    before = changes.enrollment_state_as_of(golden.matriculas, feed, "2024-06-01T10:00:00")
    assert {r["id"]: r["status"] for r in before.collect()}[4] == "ativa"
    assert before.count() == 6


def test_late_changes_brute_force(spark):
    entries = [(1, 7, "ativa", 1, 5), (2, 7, "concluida", 2, 3), (3, 7, "ativa", 3, 9), (4, 7, "x", 3, 1),
               (5, 8, "ativa", 1, 1), (5, 8, "ativa", 1, 1)]
    got = sorted(r["id"] for r in changes.late_changes(_feed(spark, entries)).collect())
    unique = {e[0]: e for e in entries}.values()
    expected = sorted({c[0] for c in unique for o in unique if o[1] == c[1] and o[3] > c[3] and o[4] < c[4]})
    assert got == expected == [1, 2]


def test_status_transitions(golden, spark):
    feed = _feed(spark, [(1, 4, "concluida", 1, 1), (2, 4, "cancelada", 2, 2), (3, 99, "ativa", 1, 1)])
    got = sorted(rows(changes.status_transitions(golden.matriculas, feed)), key=repr)
    assert got == sorted([("ativa", "concluida", 1), ("concluida", "cancelada", 1), (None, "ativa", 1)], key=repr)


# ---------------------------------------------------------------- checked appends, updates and CSV ingest


def test_append_rows_numbers_checks_and_rejects_whole_batches(golden, spark):
    from lectern.operators.maintain import BatchRejected, append_rows

    rows_in = spark.createDataFrame([(4, 5), (5, 4)], "matricula_id long, aula_id long")
    changed, added = append_rows(golden, "progresso_aulas", rows_in, order_by=["matricula_id", "aula_id"])
    assert rows(added, "id", "concluida", "tempo_assistido_minutos") == [(7, False, 0), (8, False, 0)]
    assert changed.progresso_aulas.count() == 8
    too_long = spark.createDataFrame([(5, 5, 11)], "matricula_id long, aula_id long, tempo_assistido_minutos int")
    with pytest.raises(BatchRejected):
        append_rows(golden, "progresso_aulas", too_long, order_by=["matricula_id"])
    duplicate = spark.createDataFrame([(1, 1)], "matricula_id long, aula_id long")
    with pytest.raises(BatchRejected):
        append_rows(golden, "progresso_aulas", duplicate, order_by=["matricula_id"])


def test_checked_update_rechecks_only_what_changed(golden, spark):
    from lectern.operators.maintain import BatchRejected, checked_update

    shorter = spark.createDataFrame([(1, 5)], "id long, duracao_minutos smallint")
    checked_update(golden, "aulas", shorter)  # old progress may exceed a shortened lesson
    moved = spark.createDataFrame([(1, 2)], "id long, curso_id long")
    with pytest.raises(BatchRejected):
        checked_update(golden, "avaliacoes", moved)
    more = spark.createDataFrame([(1, 11)], "id long, tempo_assistido_minutos int")
    with pytest.raises(BatchRejected):
        checked_update(golden, "progresso_aulas", more)


def test_read_csv_checked(spark, scratch):
    from lectern.sources.csv_ingest import read_csv_checked

    path = f"{scratch}/cursos.csv"
    # Made-up course lines: one valid, one with a bad price, one with a blank title and a bad level.
    with open(path, "w", encoding="utf-8") as out:
        out.write("id,titulo,descricao,categoria_id,instrutor_id,preco,carga_horaria,nivel,data_criacao\n")
        out.write("1,Curso A,,1,1,10.50,8,iniciante,2024-01-01 00:00:00\n")
        out.write("2,Curso B,,1,1,dez,8,iniciante,2024-01-01 00:00:00\n")
        out.write('3,"  ",,1,1,1.00,8,Avancado,2024-01-01 00:00:00\n')
    valid, rejected = read_csv_checked(spark, path, "cursos")
    assert rows(valid, "id", "preco") == [(1, D("10.50"))]
    assert sorted((r["id"], list(r["regras"])) for r in rejected.collect()) == [
        ("2", ["preco:tipo"]), ("3", ["nivel:enum", "titulo:vazio"]),
    ]


def test_csv_columns_follow_the_header_and_surplus_fields_are_refused(spark, scratch):
    from lectern.sources.csv_ingest import read_csv_checked

    # Made-up category lines: one fits, one has an unquoted comma, one lacks a field.
    with open(f"{scratch}/categorias.csv", "w", encoding="utf-8") as out:
        out.write("id,descricao,nome\n1,\"pintura, desenho\",Artes\n2,pintura, desenho,Artes\n3,curto\n")
    valid, rejected = read_csv_checked(spark, f"{scratch}/categorias.csv", "categorias")
    assert rows(valid, "id", "nome", "descricao") == [(1, "Artes", "pintura, desenho")]
    assert sorted(rows(rejected, "linha_original", "regras")) == [
        ("2,pintura, desenho,Artes", ["linha:campos"]), ("3,curto", ["linha:campos"])]
    for number, header in enumerate(("id,nome,nome", "id,descricao", "id,nome,outra")):
        path = f"{scratch}/bad{number}.csv"
        with open(path, "w", encoding="utf-8") as out:
            out.write(f"{header}\n1,a,b\n")
        with pytest.raises(ValueError, match="header"):
            read_csv_checked(spark, path, "categorias")


def test_unreadable_stream_results_are_an_error(spark, scratch):
    from lectern.streaming.keyed_log import read_log

    assert read_log(spark, f"{scratch}/none", "id bigint").count() == 0
    with open(f"{scratch}/part.parquet", "w") as out:
        out.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_log(spark, scratch, "id bigint").collect()


def test_corrections_are_applied_by_whole_batches(spark, golden):
    from lectern.operators.corrections import apply_corrections, judge_corrections

    new = [(1, 1, None, None, 9), (2, 1, False, None, None), (3, 2, None, None, 31), (4, 2, None, None, 1), (99, 3, True, None, None),
           (5, 4, True, None, -1)]
    schema = "progresso_id bigint, lote_id bigint, concluida boolean, data_conclusao timestamp, tempo_assistido_minutos int"
    judged = judge_corrections(golden, spark.createDataFrame(new, schema))
    got = {r.progresso_id: (r.aplicada, r.regras, r.concluida, r.tempo_assistido_minutos) for r in judged.collect()}
    assert got == {
        1: (True, [], True, 9), 2: (True, [], False, 20), 3: (False, ["tempo_assistido_minutos:excede"], True, 30),
        4: (False, [], True, 10), 99: (False, ["progresso_id:inexistente"], None, None),
        5: (False, ["concluida:data", "tempo_assistido_minutos:faixa"], False, 5)}
    table = {r.id: (r.concluida, r.data_conclusao is None, r.tempo_assistido_minutos)
             for r in apply_corrections(golden.progresso_aulas, judged).collect()}
    assert table == {1: (True, False, 9), 2: (False, True, 20), 3: (True, False, 30), 4: (True, False, 10), 5: (False, True, 5),
                     6: (True, False, 10)}


def test_course_pages(golden):
    from lectern.operators.course_pages import course_documents, related_courses

    page = {r.curso_id: r for r in course_documents(golden).collect()}
    assert [(m.id, [a.id for a in m.aulas]) for m in page[1].modulos] == [(2, [3, 2]), (1, [1])]
    assert (page[1].total_minutos, page[1].media_avaliacoes, page[1].qtd_avaliacoes) == (60, D("5.00"), 2)
    assert [(m.id, m.aulas) for m in page[3].modulos] == [(5, [])] and page[3].media_avaliacoes is None
    assert sorted(rows(related_courses(golden))) == [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (3, 1, 1, 1, 1 / 3)]


def test_ordered_scans_split_a_hot_enrollment(spark):
    """One enrollment with most of the feed: results equal a brute-force answer."""
    import random

    rnd = random.Random(7)
    entries = []
    for cid in range(1, 1201):
        mid = 1 if cid <= 1000 else rnd.randint(2, 40)
        changed = rnd.randint(0, 300)
        entries.append((cid, mid, rnd.choice(["ativa", "concluida", "cancelada"]), changed, changed + rnd.randint(0, 50)))
    out = []
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for cid, mid, status, changed, received in entries:
        out.append((cid, mid, 1, 1, d("2024-01-01"), None, status, D("1.00"),
                    base + dt.timedelta(minutes=changed), base + dt.timedelta(minutes=received)))
    feed = spark.createDataFrame(out, FEED_SCHEMA)
    late = sorted(r["id"] for r in changes.late_changes(feed).collect())
    expected_late = sorted({c[0] for c in entries for o in entries if o[1] == c[1] and o[3] > c[3] and o[4] < c[4]})
    assert late == expected_late
    empty_base = spark.createDataFrame([], TABLES["matriculas"].schema)
    got = sorted(rows(changes.status_transitions(empty_base, feed)), key=repr)
    counts: dict = {}
    for mid in {e[1] for e in entries}:
        seq = sorted((e for e in entries if e[1] == mid), key=lambda e: (e[3], e[0]))
        prev = None
        for e in seq:
            counts[(prev, e[2])] = counts.get((prev, e[2]), 0) + 1
            prev = e[2]
    assert got == sorted(((a, b, n) for (a, b), n in counts.items()), key=repr)


def test_load_dataset_writes_all_or_nothing_and_adds_to_a_base(golden, spark, scratch):
    from lectern.plans.jobs import load_dataset
    from lectern.sources.storage import dataset_is_complete, write_dataset

    write_dataset(spark, dict(golden.items()), f"{scratch}/atual")
    summary = {r["tabela"]: tuple(r)[1:] for r in load_dataset(spark, f"{scratch}/atual", f"{scratch}/carga").collect()}
    assert summary["alunos"] == (4, 0, True) and all(v[2] for v in summary.values())
    assert dataset_is_complete(spark, f"{scratch}/carga/dados")
    extra = make_db(spark, {t: [] for t in GOLDEN_ROWS},
                    alunos=[(5, "Eva", "eva@example.com", d("1995-05-05"), ts("2024-01-01"))])
    write_dataset(spark, dict(extra.items()), f"{scratch}/novos")
    added = {r["tabela"]: tuple(r)[1:] for r in
             load_dataset(spark, f"{scratch}/novos", f"{scratch}/carga2", base=f"{scratch}/carga/dados").collect()}
    assert added["alunos"] == (1, 0, True)
    assert spark.read.parquet(f"{scratch}/carga2/dados/alunos.parquet").count() == 5
    clash = make_db(spark, {t: [] for t in GOLDEN_ROWS},
                    alunos=[(5, "Eva", "ALICE@example.com", d("1995-05-05"), ts("2024-01-01"))])
    write_dataset(spark, dict(clash.items()), f"{scratch}/conflito")
    refused = {r["tabela"]: tuple(r)[1:] for r in
               load_dataset(spark, f"{scratch}/conflito", f"{scratch}/carga3", base=f"{scratch}/carga/dados").collect()}
    assert refused["alunos"] == (1, 2, False) and not dataset_is_complete(spark, f"{scratch}/carga3/dados")
