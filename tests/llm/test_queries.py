"""Columns that the ready-made queries derive from their operators' results."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from lectern.llm import queries

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_overlapping_items_are_digested_in_order(spark, folder, texts):
    phrases = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORDS.findall((item.text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9)) if words else []:
            phrases.setdefault(" ".join(words[at:at + 10]), set()).add(str(item.item_id))
    got = queries.benchmark_overlaps(spark, folder).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for row in got:
        whole = f" {' '.join(WORDS.findall(texts[row.doc_id].translate(LOWER)))} "
        items = sorted(set().union(*[own for phrase, own in phrases.items() if f" {phrase} " in whole]))
        assert (row.n_items, row.items_sha256) == (len(items), hashlib.sha256(",".join(items).encode()).hexdigest())
        assert row.contaminated == (row.n_hit > 0) == bool(items)


def test_shards_report_sizes_and_checksums(spark, folder, texts):
    got = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)} and {r.shard for r in got} == set(range(8))


def test_held_out_rows_and_predictions(spark, folder, texts):
    scored = queries.text_probabilities(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scored} == {k: remainder(k, 7) == 2 for k in texts}
    toxic = queries.toxic_documents(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {k: remainder(k, 3) == 1 for k in texts}
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in toxic)
