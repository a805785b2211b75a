"""Streaming jobs: copies across batches, late arrivals, and a stop and restart mid-feed."""

from __future__ import annotations

from decimal import Decimal

from conftest import GOLDEN_ROWS, d, make_db, rows, ts
from lectern.model import MUDANCAS_MATRICULA, TABLES
from lectern.operators import changes
from lectern.streaming import jobs

D = Decimal


def _append(spark, data, schema, folder):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _change(cid, mid, status, changed_hour, received_hour):
    return (cid, mid, 1, 1, d("2024-01-01"), None, status, D("10.00"),
            ts(f"2024-06-01T{changed_hour:02d}:00:00"), ts(f"2024-06-01T{received_hour:02d}:00:00"))


def test_change_stream_matches_batch_upsert_across_restart(spark, golden, scratch):
    feed, sink, ckpt = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/ckpt"
    first = [_change(1, 4, "concluida", 10, 10), _change(2, 99, "ativa", 1, 1)]
    late = [_change(3, 4, "cancelada", 9, 12), _change(1, 4, "concluida", 10, 10)]  # older event, and a copy
    _append(spark, first, MUDANCAS_MATRICULA, feed)
    _run(jobs.start_enrollment_changes(spark, feed, sink, ckpt))
    _append(spark, late, MUDANCAS_MATRICULA, feed)
    _run(jobs.start_enrollment_changes(spark, feed, sink, ckpt))  # restart from the checkpoint
    streamed = sorted(rows(jobs.enrollment_changes_result(spark, golden.matriculas, sink)))
    everything = spark.createDataFrame(first + late, MUDANCAS_MATRICULA)
    assert streamed == sorted(rows(changes.apply_enrollment_changes(golden.matriculas, everything)))
    assert dict((r[0], r[5]) for r in streamed)[4] == "concluida"


def test_progress_and_review_streams(spark, scratch):
    progress = GOLDEN_ROWS["progresso_aulas"]
    _append(spark, progress[:4], TABLES["progresso_aulas"].schema, f"{scratch}/p")
    _append(spark, progress[2:], TABLES["progresso_aulas"].schema, f"{scratch}/p")
    db = make_db(spark)
    _run(jobs.start_progress_completion(spark, f"{scratch}/p", f"{scratch}/done", f"{scratch}/c1"))
    got = {r[0]: r[1:] for r in rows(jobs.progress_completion_result(spark, db, f"{scratch}/done"))}
    assert got == {1: (3, 3, D("100.00")), 2: (1, 3, D("33.33")), 3: (0, 3, D("0.00")), 4: (1, 2, D("50.00")),
                   5: (0, 2, D("0.00"))}
    reviews = GOLDEN_ROWS["avaliacoes"]
    _append(spark, reviews, TABLES["avaliacoes"].schema, f"{scratch}/r")
    _append(spark, reviews[:1], TABLES["avaliacoes"].schema, f"{scratch}/r")
    _run(jobs.start_review_ratings(spark, f"{scratch}/r", f"{scratch}/ratings", f"{scratch}/c2"))
    assert sorted(rows(jobs.review_ratings_result(spark, f"{scratch}/ratings"))) == [(1, 2, D("5.00")), (2, 1, D("4.00"))]


def test_compacted_upsert_log_keeps_versions(spark, golden, scratch):
    feed, ckpt = f"{scratch}/feed", f"{scratch}/ckpt"
    _append(spark, [_change(1, 4, "concluida", 10, 10)], MUDANCAS_MATRICULA, feed)
    _run(jobs.start_enrollment_changes(spark, feed, f"{scratch}/sink1", ckpt))
    jobs.compact_enrollment_changes(spark, (f"{scratch}/sink1",), f"{scratch}/compacted")
    _append(spark, [_change(2, 4, "cancelada", 9, 11)], MUDANCAS_MATRICULA, feed)  # older event, arrives later
    _run(jobs.start_enrollment_changes(spark, feed, f"{scratch}/sink2", ckpt))
    table = dict((r[0], r[5]) for r in rows(
        jobs.enrollment_changes_result(spark, golden.matriculas, f"{scratch}/compacted", f"{scratch}/sink2")))
    assert table[4] == "concluida"
