"""Licence notices against a plain search for their key phrases."""

from __future__ import annotations

import random
import re

from lectern.llm import queries
from lectern.llm.licenses import NOTICES, PHRASES, find_licenses

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(text, notices=PHRASES + NOTICES):
    """Number of words, and (notice, start) of every key phrase."""
    words = WORDS.findall((text or "").translate(LOWER))
    found = set()
    for k, notice in enumerate(notices):
        phrase = notice.key.split()
        found |= {(k, at) for at in range(len(words) - len(phrase) + 1) if words[at:at + len(phrase)] == phrase}
    return len(words), found


def some_texts():
    draw = random.Random(7)
    words = sorted({w for n in PHRASES + NOTICES for w in n.text.split()} | {"é", "by", "CC", "ALL", "x-y"})
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(150)]
    texts += [" ... ".join(draw.choice(PHRASES + NOTICES).text.title() for _ in range(3)) for _ in range(60)]
    return texts + [None, "", "CC", "cc-BY", "by cc by cc by", "All\nRights\tReserved!", "Cc by " * 20_000, "éall rights reserved", "ALL RIGHTS RESERVEDÉ"]


def test_every_key_phrase_is_found(spark):
    texts = some_texts()
    rows = [(k, t, "a", 1) for k, t in enumerate(texts)] + [(0, texts[0], "a", 1), (None, "cc by", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _words string, n_words int").repartition(3)
    got = find_licenses(docs).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "_words", "n_words", "licenses"}
    for row in got:
        n_words, found = plain_search(row.text)
        assert row.licenses.n_words == n_words
        assert sorted((f.notice, f.word) for f in row.licenses.found) == sorted(found), row.text
        assert all(0 < f.share <= 1 for f in row.licenses.found)
    whole = find_licenses(docs.where("doc_id is null")).first().licenses.found
    assert [(f.label, f.share) for f in whole] == [("cc-by", 1.0)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_no_python_runs_on_the_texts(spark):
    plan = find_licenses(spark.createDataFrame([(1, "x")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_plain_phrases_are_also_reported_on_their_own(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.licensed_documents(spark, folder).collect()
    assert len(got) == len(texts) and any(r.n_base for r in got)
    for row in got:
        n_words, found = plain_search(texts[row.doc_id])
        starts = [at for k, at in found if k < len(PHRASES)]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, len(starts), min(starts, default=None), max(starts, default=None))
        labels = lambda base: ",".join(sorted({(PHRASES + NOTICES)[k].label for k, _ in found if k < len(PHRASES) or not base}))
        assert (row.base_labels, row.labels) == (labels(True), labels(False)) and (row.score > 0) == bool(found) and row.score <= 1
