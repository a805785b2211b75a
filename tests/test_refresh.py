"""Imports, checked loads and feeds, compared with plain loops that take one row or event at a time."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from lectern.model import COURSE_TABLES, TABLES
from lectern.operators import changes, integrity, lifecycle, loading, sizing
from lectern.plans import jobs, refresh, upkeep
from lectern.sources.parts import parts, read_parts
from lectern.sources.published import part_of, read_published
from lectern.sources.storage import dataset_is_complete
from lectern.sources.tables import Tables, read_table, table_path

AS_OF = dt.date(2024, 8, 31)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
RANGES = {
    "data_nascimento": lambda v: dt.date(1900, 1, 1) <= v <= AS_OF, "preco": lambda v: v >= 0, "valor_pago": lambda v: v >= 0,
    "tempo_assistido_minutos": lambda v: v >= 0, "carga_horaria": lambda v: v > 0, "ordem": lambda v: v >= 1,
    "duracao_minutos": lambda v: v >= 1, "nota": lambda v: 1 <= v <= 5,
}


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder if os.path.isdir(folder) else pytest.skip("no such dataset")


def own_failures(table, row, unread=()):
    """Labels of the rules that ``row`` breaks by itself."""
    spec, found = TABLES[table], {f"{c}:tipo" for c in unread}
    found |= {f"{c}:nulo" for c in spec.required if row[c] is None and c not in unread}
    found |= {f"{c}:tamanho" for c, n in spec.max_length.items() if row[c] is not None and len(row[c]) > n}
    found |= {f"{c}:enum" for c, labels in spec.enums.items() if row[c] is not None and row[c] not in labels}
    found |= {f"{c}:vazio" for c in spec.non_blank if row[c] is not None and not row[c].strip(" ")}
    found |= {f"{c}:formato" for c in spec.emails if row[c] is not None and not EMAIL.fullmatch(row[c])}
    found |= {f"{c}:faixa" for c, fits in RANGES.items() if row.get(c) is not None and not fits(row[c])}
    if table == "matriculas" and row["data_conclusao"] and row["data_matricula"] and row["data_conclusao"] < row["data_matricula"]:
        found.add("data_conclusao:ordem")
    if table == "progresso_aulas" and row["concluida"] is not None and "data_conclusao" not in unread:
        if row["concluida"] != (row["data_conclusao"] is not None):
            found.add("concluida:data")
    return found


def insert_one_by_one(tables):
    """``tables``: per table (order, row, unread columns).  Returns the loaded rows by id, and {(table, order): labels} of the rest."""
    loaded, refused = {}, {}
    for table in COURSE_TABLES:
        spec, own, taken = TABLES[table], {}, set()
        keys = {"id:unico": lambda r: r["id"]}
        keys |= {"+".join(k) + ":unico": lambda r, k=k: tuple(r[c] for c in k) for k in spec.unique_keys}
        keys |= {f"{c}:unico": lambda r, c=c: r[c].lower() for c in spec.emails}
        for order, row, unread in sorted(tables[table], key=lambda x: x[0]):
            labels = own_failures(table, row, unread)
            labels |= {f"{c}:fk" for c, parent in spec.parents if row[c] is not None and row[c] not in loaded[parent]}
            owner = loaded["matriculas"].get(row["matricula_id"]) if table == "avaliacoes" else None
            if owner and row["curso_id"] is not None and owner["curso_id"] != row["curso_id"]:
                labels.add("curso_id:diverge")
            lesson = loaded["aulas"].get(row["aula_id"]) if table == "progresso_aulas" else None
            if lesson and row["tempo_assistido_minutos"] is not None and row["tempo_assistido_minutos"] > lesson["duracao_minutos"]:
                labels.add("tempo_assistido_minutos:excede")
            labels = labels or {label for label, key in keys.items() if (label, key(row)) in taken}
            if labels:
                refused[table, order] = sorted(labels)
            else:
                own[row["id"]] = row
                taken |= {(label, key(row)) for label, key in keys.items()}
        loaded[table] = own
    return loaded, refused


def dicts(df):
    return [r.asDict() for r in df.distinct().collect()]


def test_rows_load_as_if_inserted_one_at_a_time(spark, root, scratch):
    tables = {t: [(r["id"], r, ()) for r in dicts(read_table(spark, root, t))] for t in COURSE_TABLES}
    loaded, refused = insert_one_by_one(tables)
    got = refresh.load_valid_rows(spark, root, scratch).collect()
    assert {(r.tabela, r.id): r.regras for r in got} == refused and len(got) == len(refused)
    for table in COURSE_TABLES:
        written = read_table(spark, f"{scratch}/dados", table).collect()
        assert len(written) == len(loaded[table]) and {r.id: r.asDict() for r in written} == loaded[table]
    assert integrity.validate_all(Tables.read(spark, f"{scratch}/dados")).count() == 0
    assert dataset_is_complete(spark, f"{scratch}/dados")


def fields(line):
    """The fields of a CSV line, or None where a quote stands inside a field."""
    if not re.fullmatch(r'("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*', line):
        return None
    return next(csv.reader([line]), [""])


def files(lines):
    """(line, header, fields) of every line that isn't a header."""
    headers = {}
    for line in sorted(lines, key=lambda r: r.id):
        if line.arquivo_id not in headers:
            headers[line.arquivo_id] = fields(line.texto)
        else:
            own, header = fields(line.texto), headers[line.arquivo_id]
            yield line, header, own if own and header and len(own) == len(header) else None


def read_value(text, kind):
    if kind == "string":
        return text
    if kind in ("date", "timestamp"):
        form = "%Y-%m-%d" if kind == "date" else "%Y-%m-%d %H:%M:%S"
        if not re.fullmatch(r"\d{4}-\d\d-\d\d" + r" \d\d:\d\d:\d\d" * (kind == "timestamp"), text):
            return None
        try:
            value = dt.datetime.strptime(text, form)
        except ValueError:
            return None
        return value.date() if kind == "date" else value
    if kind == "boolean":
        return {"true": True, "false": False}.get(text)
    if kind.startswith("decimal"):
        return Decimal(text) if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text) else None
    limit = {"smallint": 15, "int": 31, "bigint": 63}[kind]
    value = int(text) if re.fullmatch("-?[0-9]+", text) else None
    return value if value is not None and -(1 << limit) <= value < 1 << limit else None


def test_csv_lines_load_as_if_inserted_one_at_a_time(spark, root, scratch):
    by_columns = {tuple(sorted(spec.columns)): t for t, spec in TABLES.items()}
    tables, expected = {t: [] for t in COURSE_TABLES}, {}
    for line, header, own in files(read_table(spark, root, "linhas_carga").collect()):
        table = by_columns.get(tuple(sorted(header or [])))
        if table is None or own is None:
            expected[line.id] = (table, ["linha:campos" if table else "arquivo:cabecalho"])
            continue
        texts = {c: t or None for c, t in zip(header, own)}
        row = {f.name: texts[f.name] and read_value(texts[f.name], f.dataType.simpleString()) for f in TABLES[table].schema}
        tables[table].append((line.id, row, [c for c in row if texts[c] is not None and row[c] is None]))
    loaded, refused = insert_one_by_one(tables)
    expected |= {line: (table, labels) for (table, line), labels in refused.items()}
    got = refresh.load_csv_tables(spark, root, scratch).collect()
    assert {r.id: (r.tabela, r.regras) for r in got} == expected and len(got) == len(expected)
    assert {t: read_table(spark, f"{scratch}/dados", t).count() for t in COURSE_TABLES} == {t: len(loaded[t]) for t in COURSE_TABLES}


def test_a_row_kept_out_frees_its_keys(spark, scratch):
    # Made-up lines: the second repeats an id, so its name is free for the third.
    people = ["id,nome,descricao", "1,Artes,", "1,Bancos,", "2,Bancos,", '3,"Artes",x', "4,Redes,", '5,"Re""des",', '6,Re"des,', "7,Jogos"]
    lines = [(k, 1, text) for k, text in enumerate(people)] + [(100, 2, "nome,id"), (101, 2, "x,1")]
    spark.createDataFrame(lines, "id long, arquivo_id long, texto string").write.parquet(table_path(scratch, "linhas_carga"))
    got = {r.id: (r.tabela, r.regras) for r in refresh.load_csv_tables(spark, scratch, f"{scratch}/out").collect()}
    assert got == {2: ("categorias", ["id:unico"]), 4: ("categorias", ["nome:unico"]), 7: ("categorias", ["linha:campos"]),
                   8: ("categorias", ["linha:campos"]), 101: (None, ["arquivo:cabecalho"])}
    assert [r.nome for r in read_table(spark, f"{scratch}/out/dados", "categorias").orderBy("id").collect()] == ["Artes", "Bancos", "Redes", 'Re"des']


def signup_failures(line):
    found, email, birth, signup = set(), line["email"], line["data_nascimento"], line.get("data_cadastro") or None
    found |= {"nome:vazio"} if not line["nome"].strip(" ") else {"nome:tamanho"} if len(line["nome"]) > 100 else set()
    found |= {"email:nulo"} if not email else set() if EMAIL.fullmatch(email) else {"email:formato"}
    day = read_value(birth, "date")
    found |= {"data_nascimento:nulo"} if not birth.strip(" ") else {"data_nascimento:tipo"} if day is None else (
        set() if RANGES["data_nascimento"](day) else {"data_nascimento:faixa"})
    return found | ({"data_cadastro:tipo"} if signup and read_value(signup, "timestamp") is None else set())


def test_signup_files_are_judged_day_by_day(spark, root, scratch):
    alunos = read_table(spark, root, "alunos").collect()
    students, accepted, expected = {r.email.lower() for r in alunos if r.email}, {}, {}
    seen = defaultdict(set)
    for line, header, own in sorted(files(read_table(spark, root, "linhas_cadastro").collect()), key=lambda x: (x[0].recebido_em.date(), x[0].id)):
        day = line.recebido_em.date()
        if sorted(header or []) not in (["data_nascimento", "email", "nome"], ["data_cadastro", "data_nascimento", "email", "nome"]):
            expected[line.id] = (day, None, None, ["arquivo:cabecalho"])
            continue
        if own is None:
            expected[line.id] = (day, None, None, ["linha:campos"])
            continue
        row = dict(zip(header, own))
        labels, address = signup_failures(row), row["email"].lower()
        if address and (address in students or address in seen[day] or accepted.get(address, day) < day):
            labels.add("email:unico")
        seen[day].add(address)
        if not labels:
            accepted.setdefault(address, day)
        expected[line.id] = (day, row["nome"], row["email"], sorted(labels))
    got = refresh.import_signup_files(spark, root, scratch).collect()
    assert {r.id: (r.lote, r.nome, r.email, r.regras) for r in got} == expected and len(got) == len(expected)
    assert all(r.aceita == (not r.regras) for r in got)
    students = read_parts(spark, f"{scratch}/alunos", "alunos").collect()
    new = sorted(r.id for r in students)[len(alunos):]
    assert len(new) == len(accepted) and new == list(range(max(r.id for r in alunos) + 1, max(r.id for r in alunos) + 1 + len(new)))
    assert table_path(root, "alunos") in parts(spark, f"{scratch}/alunos")  # old students are not written again


def replay(spark, root, mudancas=None, exclusoes=None):
    """Enrollments after taking all events one by one, and the ids that were in the table."""
    state = {r["id"]: r for r in dicts(read_table(spark, root, "matriculas"))}
    events = [((r["alterado_em"], 0, r["id"]), r) for r in (dicts(read_table(spark, root, "mudancas_matricula")) if mudancas is None else mudancas)]
    events += [((r["excluido_em"], 1, r["id"]), r) for r in (dicts(read_table(spark, root, "exclusoes_matricula")) if exclusoes is None else exclusoes)]
    before, changed = dict(state), set()
    for (_, deletion, _), event in sorted(events, key=lambda e: e[0]):
        key = event["matricula_id"]
        changed.add(key)
        if deletion:
            state.pop(key, None)
        else:
            state[key] = {**{c: event[c] for c in TABLES["matriculas"].columns}, "id": key}
    return before, changed, state


def test_synced_enrollments_are_those_of_a_replay(spark, root, scratch):
    before, changed, after = replay(spark, root)
    progress, reviews = dicts(read_table(spark, root, "progresso_aulas")), dicts(read_table(spark, root, "avaliacoes"))
    got = {r.id: r for r in refresh.sync_enrollments(spark, root, scratch).collect()}
    assert got.keys() == before.keys() | after.keys()
    for key, row in got.items():
        action = "excluida" if key not in after else "inserida" if key not in before else "alterada" if key in changed else "mantida"
        own = after.get(key, dict.fromkeys(TABLES["matriculas"].columns))
        assert (row.acao, row.curso_id, row.status, row.valor_pago) == (action, own["curso_id"], own["status"], own["valor_pago"])
        gone = action == "excluida"
        assert row.progresso_removido == (len({p["id"] for p in progress if p["matricula_id"] == key}) if gone else 0)
        assert row.avaliacoes_removidas == (len({p["id"] for p in reviews if p["matricula_id"] == key}) if gone else 0)
    assert {r["id"]: r for r in dicts(read_table(spark, scratch, "matriculas"))} == after
    left = {r.matricula_id for r in read_table(spark, scratch, "progresso_aulas").collect()}
    assert not left & {k for k, r in got.items() if r.acao == "excluida"}


def test_history_periods_are_those_of_a_replay(spark, root, scratch):
    columns = TABLES["matriculas"].columns
    events = defaultdict(dict)
    for r in dicts(read_table(spark, root, "mudancas_matricula")):
        own = events[r["matricula_id"]].setdefault(r["alterado_em"], (-1, None))
        if r["id"] > own[0]:
            events[r["matricula_id"]][r["alterado_em"]] = r["id"], {**{c: r[c] for c in columns}, "id": r["matricula_id"]}
    for r in dicts(read_table(spark, root, "exclusoes_matricula")):
        events[r["matricula_id"]][r["excluido_em"]] = float("inf"), None
    base, expected = {r["id"]: r for r in dicts(read_table(spark, root, "matriculas"))}, []
    for key in base.keys() | events.keys():
        state, begin = base.get(key), None
        for instant, (_, new) in sorted(events[key].items()):
            if new != state:
                expected += [(begin, instant, state)] if state else []
                state, begin = new, instant
        expected += [(begin, None, state)] if state else []
    got = upkeep.enrollment_history(spark, root, scratch).collect()
    flat = lambda begin, end, state: (begin, end, *(state[c] for c in columns))
    assert sorted(map(repr, (flat(r.inicio, r.fim, r) for r in got))) == sorted(repr(flat(*e)) for e in expected)


def test_refreshing_published_enrollments_writes_only_changed_parts(spark, root, scratch):
    since = dt.datetime(2024, 8, 1)
    feeds = [dicts(read_table(spark, root, t)) for t in ("mudancas_matricula", "exclusoes_matricula")]
    *_, before = replay(spark, root, *[[r for r in f if r["recebido_em"].replace(tzinfo=None) < since] for f in feeds])
    *_, after = replay(spark, root, *feeds)
    place = lambda r: (r["data_matricula"].year, r["status"])
    got = {(r.ano, r.status): r for r in upkeep.refresh_published_enrollments(spark, root, scratch).collect()}
    assert got.keys() == {place(r) for r in [*before.values(), *after.values()]}
    for part, row in got.items():
        old, new = ({k: r for k, r in rows.items() if place(r) == part} for rows in (before, after))
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert (row.linhas_antes, row.linhas_depois, row.entraram, row.sairam, row.alteradas) == (
            len(old), len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed)
        assert row.reescrita == (old != new)
    assert {r["id"]: r for r in dicts(read_published(spark, scratch))} == after
    first, second = parts(spark, scratch, 1), parts(spark, scratch)
    assert {part_of(p) for p in set(first) - set(second)} <= {k for k, r in got.items() if r.reescrita}
    assert all((p in first) != got[part_of(p)].reescrita for p in second)
    again = upkeep.refresh_published_enrollments(spark, root, scratch)
    assert again.where("reescrita").count() == 0 and parts(spark, scratch) == second


def test_a_second_nightly_run_without_events_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    old = {t: read_table(spark, root, t).count() for t in COURSE_TABLES}
    first = refresh.nightly_refresh(spark, root, f"{scratch}/first").collect()
    version = f"{scratch}/first/carga/dados"
    for feed in ("mudancas_matricula", "exclusoes_matricula", "correcoes_progresso"):
        read_table(spark, root, feed).limit(0).write.parquet(table_path(version, feed))
    second = refresh.nightly_refresh(spark, version, f"{scratch}/second").collect()
    assert first and sorted(first) == sorted(second)
    assert {t: read_table(spark, root, t).count() for t in COURSE_TABLES} == old
    assert integrity.validate_all(Tables.read(spark, version)).count() == 0


def test_loads_move_no_whole_rows_to_judge_them(spark, root):
    tables = {t: read_table(spark, root, t) for t in COURSE_TABLES}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        judged = loading.with_broken_rules(loading.in_id_order(tables["progresso_aulas"]), "progresso_aulas", tables)
        assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_reports_read_tables_without_copies_where_they_are(spark, root, scratch):
    refresh.load_valid_rows(spark, root, f"{scratch}/carga")
    version = f"{scratch}/carga/dados"
    counts = [sorted(jobs.reporting_batch(spark, version, f"{scratch}/{c}", copies=c).collect()) for c in (True, False)]
    assert counts[0] == counts[1] and not os.path.exists(f"{scratch}/False/_base")


def test_large_tables_are_dealt_over_more_tasks_with_the_same_result(spark, root, monkeypatch):
    matriculas, mudancas, exclusoes = (read_table(spark, root, t) for t in ("matriculas", "mudancas_matricula", "exclusoes_matricula"))
    results = lambda: [changes.apply_enrollment_changes(matriculas, mudancas), lifecycle.synced_enrollments(matriculas, mudancas, exclusoes)]
    whole = results()
    monkeypatch.setattr(sizing, "EACH", 200)
    for before, after in zip(whole, results()):
        assert "RepartitionByExpression" in after._jdf.queryExecution().optimizedPlan().toString()
        assert before.exceptAll(after).isEmpty() and before.count() == after.count()
