"""Aligned tokenizers against a plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.llm.token_alignment import align_tokenizers

# Made-up texts, some with strings that tokenizers treat in a special way.
TEXTS = ["One text of plain words.", "One text of plain words.", None, "", " ", "a", "  wide  gaps ", "tab\tand\nline\n\nbreaks", "<|endoftext|> <s> </s> <unk>",
         "emoji 🙂 é ñ ü ß 漢字 ́", "under▁score", "\x00 \x01 control", "it's 12345 o'clock", "end ", " start", "x" * 3000, "  nbsp b", "ﬁ ligature ½ ①",
         "​zero", "a\r\nb"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(files, texts):
    """Per text (ids of A, ids of B, groups as text, linked pairs), from whole encodings."""
    import sentencepiece
    import tokenizers

    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    out = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens = [bytes(code[c] for c in a.id_to_token(i)) for i in ids_a], [bytes_b(i) for i in ids_b]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            out.append(([], [], "", []))
            continue
        ends = [{len(b"".join(t[:k + 1])): k for k in range(len(t))} if len(t) < 500 else None for t in tokens]
        for side, t in enumerate(tokens):
            if ends[side] is None:
                total, ends[side] = 0, {}
                for k, token in enumerate(t):
                    total += len(token)
                    ends[side][total] = k
        shared, groups, start = sorted(ends[0].keys() & ends[1].keys()), [], (0, 0)
        for end in shared:
            stop = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids_a[start[0]:stop[0]])) + "|" + ",".join(map(str, ids_b[start[1]:stop[1]])))
            start = stop
        out.append((ids_a, ids_b, ";".join(groups), [(ids_a[ends[0][e]], ids_b[ends[1][e]]) for e in shared]))
    return out


def test_alignment_is_that_of_whole_texts(spark, data_dir, files):
    draw = random.Random(2)
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    letters = "ab \t\n.é1▁'<|>"
    texts = TEXTS + real + ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, copies int").repartition(3)
    measures, pairs = align_tokenizers(docs, files[0].replace(".json", ".tiktoken"), files[1])
    got, expected = {r.doc_id: r for r in measures.collect()}, plain_alignment(files, texts)
    counts = Counter(pair for _, _, _, links in expected for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(got) == len(texts) and sum(bool(e[0]) for e in expected) > 250
    for k, (ids_a, ids_b, groups, links) in enumerate(expected):
        row = got[k]
        assert (row.n_a, row.n_b, row.groups) == (len(ids_a), len(ids_b), groups), texts[k]
        assert row.n_groups == row.n_links == len(links) and row.count_sum == sum(counts[p] for p in links)
        assert row.n_best == sum(counts[p] == best[p[1]] for p in links)
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if ids_a else "")
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}


def test_no_documents(spark, files):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").where(F.lit(False))
    assert [t.count() for t in align_tokenizers(docs, files[0].replace(".json", ".tiktoken"), files[1])] == [0, 0]
