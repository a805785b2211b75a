"""Language-model data operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lectern.llm import decontamination, ppm, quality, queries, vector_search
from lectern.llm.decontamination import find_overlaps
from lectern.llm.dialogues import rotate_perspectives
from lectern.llm.fm_index import FMIndex
from lectern.llm.near_duplicates import near_duplicates
from lectern.llm.packing import first_fit_decreasing, pack_documents
from lectern.llm.ppm import score_texts
from lectern.llm.quality import documents_of, judge_quality, keep_good, perplexities
from lectern.llm.sharding import even_shards, find_cuts, sort_keys
from lectern.llm.text import ALPHANUMERIC, byte_grams, hash_words, slices
from lectern.llm.toxicity import score_held_out, train
from lectern.llm.vector_search import nearest_neighbours
from lectern.llm.warc import archive_folder, read_archives, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile("[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def some_texts(n: int = 60) -> list[str | None]:
    """Random texts with exact copies, near copies, odd and empty ones."""
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") * draw.randint(1, 3) + draw.choice(["é", "on", "Ter", "9", "-x"]) for _ in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(20, 200))) for _ in range(n)]
    for k in range(n // 3):
        near = texts[k].split(" ")
        near[draw.randrange(len(near))] = "changed"
        texts += [texts[k], " ".join(near)]
    return texts + [None, "", "  \n", "One", "one ", "two words", "\x00 \x01", "a" * 300_000, "x y " * 3000]


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark, some_texts()).repartition(3).cache()


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_fm_index_counts_and_locates_every_phrase():
    text = np.random.default_rng(1).integers(1, 6, 500)
    index = FMIndex(text)
    phrases = np.array([[0, 0, a, b] for a in range(1, 7) for b in range(1, 7)] + [[1, 2, 3, 4], [0, 0, 0, 5], [0, 0, 0, 9]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = phrase[phrase > 0].tolist()
        places = [i for i in range(len(text) - len(wanted) + 1) if text[i:i + len(wanted)].tolist() == wanted]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


@pytest.mark.parametrize("held", [1 << 20, 100])
def test_overlaps_are_those_of_a_plain_search(spark, docs, monkeypatch, held):
    monkeypatch.setattr(decontamination, "PART_BYTES", held)
    monkeypatch.setattr(decontamination, "CHUNK", 3)
    known = dict(pairs(docs))
    items = [(1, " ".join(known[3].split(" ")[4:19])), (2, "TWO words"), (2, "TWO words"), (10, "changed"), (3, None), (4, "..."), (None, "One")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9)) if words else []:
            phrases.setdefault(tuple(words[at:at + 10]), set()).update([str(item)] if item else [])
    got = {r.doc_id: r for r in find_overlaps(docs, benchmark, cut=True).collect()}
    assert len(got) == len(known)
    for doc, text in known.items():
        words, hit, found = LETTERS.findall(text.translate(LOWER)), set(), set()
        for phrase, names in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at:at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found |= names
        overlap = got[doc].overlap
        assert (overlap.n_words, overlap.n_hit, overlap["items"]) == (len(words), len(hit), sorted(found))
        left = [w for k, w in enumerate(words) if k not in hit]
        assert LETTERS.findall((got[doc].text or "").translate(LOWER)) == left


def linked(docs, size, percent):
    """doc_id to (set size, smallest linked doc_id), by comparing all pairs."""
    sets = {}
    for doc, text in pairs(docs):
        words = SPACED.findall(text.translate(LOWER))
        sets[doc] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    first = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = {k: new if v == old else v for k, v in first.items()}
    return {k: (len(s), first[k]) for k, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_are_the_components_of_all_links(docs, size, percent):
    got = near_duplicates(docs, size, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(docs, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert sum(not r.kept for r in got) >= 30


@pytest.mark.parametrize("chunk", [1, 5])
def test_large_clusters_lose_no_link_between_chunks(spark, monkeypatch, chunk):
    monkeypatch.setattr("lectern.llm.near_duplicates.CHUNK", chunk)
    monkeypatch.setattr("lectern.llm.near_duplicates.PROBES", 1)
    words = [f"w{k}" for k in range(400)]
    chains = [words[at:at + 100] for start in (0, 200) for at in range(start, start + 60, 3)]  # only near neighbours are linked
    docs = make_docs(spark, [" ".join(w) for w in chains])
    got = near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(docs, 3, 85)
    assert {r.component_id for r in got} == {0, 20}


def test_word_counts_and_probabilities(docs):
    learn = F.col("doc_id") % 4 != 0
    counts: dict[str, int] = {}
    words = {doc: [*SPACED.findall(text.translate(LOWER)), "\n"] for doc, text in pairs(docs)}
    for doc, own in words.items():
        for word in own if doc % 4 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_texts(docs, learn).collect()}
    assert rows.keys() == words.keys()
    for doc, own in words.items():
        row = rows[doc]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_next_byte_probabilities_add_up_to_one(spark):
    texts = ["abracadabra", "abrac", "cadabra abra", None]
    start = ["", "abra", "zz", "abracad"]
    rows = [(i, t) for i, t in enumerate(texts)]
    for k, begin in enumerate(start):
        rows += [(100 * (k + 1) + b, begin + chr(b)) for b in range(1, 128) if not 65 <= b <= 90]
        rows.append((100_000 + k, begin))
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 4).collect()}
    # A text's end is one more symbol: the chance of "begin" followed by anything, ends included, stays below one.
    for k in range(len(start)):
        assert sum(10 ** got[100 * (k + 1) + b] for b in range(1, 128) if not 65 <= b <= 90) + 10 ** got[100_000 + k] <= 1 + 1e-9
    assert got[0] > got[303]


def test_rare_contexts_count_however_large_the_corpus_is(spark):
    rows = [(0, "plain words " * 200_000), (1, "zqxjkv"), (2, "zqxjkv"), (3, "zqxjkw")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 2).collect()}
    assert got[1] == pytest.approx(got[2]) and got[2] > got[3] + 1


def test_probabilities_do_not_depend_on_what_is_shared_or_sharded(docs, monkeypatch):
    score = lambda: {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    whole = score()
    for name, value in (("GRAMS", 50), ("SHARD", 40), ("ASKED", 100)):
        monkeypatch.setattr(ppm, name, value)
    assert score() == pytest.approx(whole)


def test_grams_of_a_common_pair_of_bytes_are_divided(monkeypatch):
    monkeypatch.setattr(ppm, "SHARD", 100)
    pair = 98 << 9 | 99
    dealt = ppm.Shards(np.array([pair, 7]), np.array([5000, 20]))
    grams = np.array([before << 27 | pair << 9 | 5 for before in range(257)], dtype=np.uint64)
    places, sizes = np.unique(dealt.of(grams), return_counts=True)
    assert len(places) == 51 and sizes.max() <= 6 and places.max() < dealt.count


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {k % 900}" * (1 + k % 7) for k in range(3000)] + ["copy"] * 3000 + [None]
    rows = make_docs(spark, texts).select("doc_id", F.length("text").alias("size"), "text", *sort_keys("text", "doc_id"))
    got = even_shards(rows, 8).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    parted = got[got.text != "copy"].groupby("text").shard.nunique()
    assert (parted > 1).sum() <= 7
    assert even_shards(rows.limit(0), 8).count() == 0


def test_cuts_fall_where_a_plain_sort_puts_them(spark):
    draw = np.random.default_rng(8)
    for heavy in ((1, 4095), (3, 4095), (7, 0)):  # the leading digits of a first key that holds most bytes
        k1 = [*(draw.integers(0, 1 << 60, 110)).tolist(), (heavy[0] << 48) + (heavy[1] << 36) + (1 << 36) - 1]
        rows = sorted(zip(k1, draw.integers(0, 1 << 60, 111).tolist(), [1] * 110 + [120]))
        total = sum(size for *_, size in rows)
        targets = [total * k / 4 for k in range(1, 4)]
        cuts = find_cuts(spark.createDataFrame(rows, "k1 long, k2 long, size long"), targets, 2.0)
        for target, (a, b, count) in zip(targets, cuts):
            below = [size for x, y, size in rows if (x, y) < (a, b)]
            nearest = min(abs(sum(size for *_, size in rows[:k]) - target) for k in range(len(rows) + 1))
            assert len(below) == count and abs(sum(below) - target) <= max(2.0, nearest)


def test_archives_give_every_page_back_once(spark):
    pages = [(k, f"http://site.example/{k}", "<p>" + "same" * 9 if k % 5 == 0 else os.urandom(3000).hex()) for k in range(200)]
    pages += [(500, None, None), (501, "http://a.example/\r\nX: y", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = write_archives(frame, archive_folder(spark))
    got = read_archives(spark, files, range_bytes=1000).collect()  # records end in later ranges
    assert len(got) == len(pages)
    first: dict[str, int] = {}
    html = {p: h or "" for p, _, h in pages}
    for row in sorted(got, key=lambda r: r.page_id):
        own = first.setdefault(html[row.page_id], row.page_id)
        data = html[row.page_id].encode()
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("response", None) if own == row.page_id else ("revisit", own))
        assert bytes(row.payload) == (data if own == row.page_id else b"")


def test_each_speaker_learns_from_their_own_words(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 2, "Bo", "Hi é"), (1, 1, "Al", "Hello"), (1, 3, "Al", None), (1, 3, "Al", None),
             (2, None, None, "?"), (None, 1, "Al", "lost"), (3, 0, "system", "alone")]
    got = {(r.conv_id, r.speaker): r for r in rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == {(1, "Al"), (1, "Bo"), (2, "unknown")}
    view = got[1, "Al"]
    assert view.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo\nHi é<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [view.text[s.start:s.stop] for s in view.loss_spans] == ["Hello", ""]
    assert [got[1, "Bo"].text[s.start:s.stop] for s in got[1, "Bo"].loss_spans] == ["Hi é"]


@pytest.mark.parametrize("numbered", [True, False])
def test_long_dialogues_are_whole_for_every_participant(spark, numbered):
    # Made-up turns: Al speaks only once, at the start.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Al", "Hello")] + [(1, k, "BC"[k % 2], f"turn {k:03}") for k in range(2, 600)]
    turns = [(c, t if numbered or k < 2 else 2, who, text) for k, (c, t, who, text) in enumerate(turns)]
    got = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.part, r.speaker) for r in got) == [(part, who) for part in range(3) for who in ("Al", "B", "C")]
    for who in ("Al", "B", "C"):
        own = sorted((r for r in got if r.speaker == who), key=lambda r: r.part)
        assert [r.n_turns for r in own] == [256, 256, 88]
        assert all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in own)
        assert [r.text[s.start:s.stop] for r in own for s in r.loss_spans] == [text for _, _, role, text in turns if role == who]
    if numbered:
        assert all("turn 255" in r.text for r in got if r.part == 1)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(2).integers(1, 101, 300)
    bins, offsets = first_fit_decreasing(sizes, 100)
    used = [0] * 300
    for item in np.argsort(-sizes, kind="stable"):
        place = next(b for b, n in enumerate(used) if n + sizes[item] <= 100)
        assert (bins[item], offsets[item]) == (place, used[place])
        used[place] += sizes[item]


def test_packed_pieces_hold_every_token_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    odd = ["a  b   c", " lead", "tail ", "x <|endoftext|> y", "tab\t\ttab\n\n z", "    wide", "it's 12 o'clock", "\x00 a b"]
    more = docs.sparkSession.createDataFrame([(10_000 + k, t, None, None, None) for k, t in enumerate(odd)], DOCS)
    docs = docs.unionByName(more)
    got = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", length=256).toPandas()
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc, text in pairs(docs):
        ids = np.array([*reference.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        own = got[got.doc_id == doc].sort_values("start")
        assert np.concatenate(own.tokens.tolist()).tolist() == ids.tolist()
        assert (own.doc_tokens == len(ids)).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 256


def test_vector_search_finds_nearly_all_true_neighbours(spark):
    draw = np.random.default_rng(4)
    vectors = [(k, v) for k, v in enumerate(draw.normal(size=(1500, 16)).round(3).tolist())]
    vectors += [(k, vectors[0][1]) for k in range(2000, 2100)]  # a common vector
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [None] + [1.0] * 15), (3300, [float("nan")] * 16), (3400, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") % 100 == 0, centroids=12).toPandas()
    ids, matrix = np.array([k for k, _ in vectors]), np.array([v for _, v in vectors])
    right = total = 0
    for query in ids[ids % 100 == 0]:
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        own = got[got.query_id == query].sort_values("rank")
        right += len(set(ids[np.lexsort((ids, distance))[:10]]) & set(own.vec_id))
        total += 10
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, [distance[ids == v][0] for v in own.vec_id])
    assert right / total >= 0.9 and not set(got.query_id) & {k for k, _ in odd}
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    few = nearest_neighbours(frame.where("vec_id < 12"), F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [10] * 12


def test_searches_visit_little_of_clustered_vectors_and_much_of_random_ones():
    draw = np.random.default_rng(8)
    random_ones = draw.normal(size=(2000, 16))
    clustered = np.repeat(draw.normal(size=(40, 16)) * 9, 50, axis=0) + draw.normal(size=(2000, 16)) / 9
    shares = []
    for points in (clustered, random_ones):
        halves = points[:, :8], points[:, 8:]
        near = [vector_search._squared(half, vector_search._codewords(half, 20)) for half in halves]
        shares.append(vector_search.needed_share(points, *near, 10, 0.96))
    assert shares[0] < 0.1 < shares[1] <= 1
    assert vector_search.needed_share(points[:5], *(d[:5] for d in near), 10, 0.96) == 1


def test_toxicity_and_quality_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    english = labels.join(docs.where("lang = 'en'").select("doc_id", "text"), "doc_id")
    scored = score_held_out(english.select("doc_id", "text"), labels, F.col("doc_id") % 3 != 1).join(labels, "doc_id").where("doc_id % 3 = 1")
    table = {(r.toxic, r.hit): r["count"] for r in scored.groupBy("toxic", (F.col("toxicity") >= 0.7).alias("hit")).count().collect()}
    assert table[1, True] >= 0.75 * (table[1, True] + table.get((1, False), 0))
    assert table.get((0, True), 0) <= 0.02 * table[0, False]
    judged = judge_quality(docs, labels).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    table = {(r.quality, r.kept): r["count"] for r in judged}
    assert table.get((1, False), 0) <= 0.01 * table[1, True] and table[0, False] >= 0.8 * (table[0, False] + table.get((0, True), 0))


def test_every_trusted_document_is_counted_and_none_judges_itself(spark, monkeypatch):
    docs = make_docs(spark, [f"sentence {i} about {i * 7} things" for i in range(300)])
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 240, 1).otherwise(0).alias("quality"))
    fits = []

    def noted(scored, trusted):
        fits.append([{r.doc_id for r in rows.select("doc_id").collect()} for rows in (scored, trusted)])
        return perplexities(scored, trusted)

    monkeypatch.setattr(quality, "perplexities", noted)
    assert judge_quality(docs, labels).count() == 300
    assert set().union(*(trusted for _, trusted in fits)) == set(range(240))
    assert sorted(i for scored, _ in fits for i in scored) == list(range(300))
    assert not any(scored & trusted for scored, trusted in fits)


@pytest.mark.parametrize("held", [100, 2])
def test_documents_are_picked_by_id(spark, monkeypatch, held):
    monkeypatch.setattr(quality, "HELD_IDS", held)  # looked up in the tasks, or joined
    docs = spark.createDataFrame([(i, f"text {i}") for i in (5, None, 0, 7, 5, -3, 9)], "doc_id long, text string")
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "doc_id long")
    picked = lambda ids: sorted(tuple(r) for r in documents_of(docs, ids).select("doc_id", "text").collect())
    assert picked(ids(5, -3, 8, 5, 9)) == [(-3, "text -3"), (5, "text 5"), (5, "text 5"), (9, "text 9")]
    assert picked(ids(0)) == [(0, "text 0")] and picked(ids()) == []


def test_trusted_texts_are_not_shuffled_to_find_them(spark, scratch):
    make_docs(spark, [f"sentence {i}" for i in range(300)]).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where the ids are too many to broadcast
    try:
        plan = documents_of(docs, docs.select("doc_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in plan


def test_small_languages_have_toxic_stems_of_their_own(spark):
    # Made-up insults: "blarg" in the large language, "zurk" in the small one.
    kinds = [("en", 1, "you blarg", 300), ("en", 0, "a fine day", 300), ("es", 1, "eres zurk", 5), ("es", 0, "eres amable", 40)]
    rows = [(lang, toxic, text) for lang, toxic, text, n in kinds for _ in range(n)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, toxic int, text string")
    stems, _ = train(table.select("doc_id", "text", "lang"), table.select("doc_id", "toxic"))
    assert set(hash_words(["blarg", "zurk"], ALPHANUMERIC)) <= set(stems)


def plain_kneser_ney(texts, asked, order=5):
    """Perplexities under a modified Kneser-Ney model, from counts in dictionaries."""
    symbols = lambda text: [0] * (order - 1) + [b + 1 for b in text.encode()] + [0]
    counts = {order: {}}
    for text in texts:
        own = symbols(text)
        for k in range(len(own) - order + 1):
            gram = tuple(own[k:k + order])
            counts[order][gram] = counts[order].get(gram, 0) + 1
    for level in range(order - 1, 0, -1):
        counts[level] = {}
        for gram in counts[level + 1]:
            counts[level][gram[1:]] = counts[level].get(gram[1:], 0) + 1
    contexts, off = {}, {}
    for level in range(2, order + 1):
        n = [sum(c == k for c in counts[level].values()) + 1e-9 for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off[level] = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3)]
        for gram, c in counts[level].items():
            total, less = contexts.get(gram[:-1], (0, 0))
            contexts[gram[:-1]] = total + c, less + off[level][min(c, 3) - 1]
    total = sum(counts[1].values()) + 0.5 * 257

    def chance(gram):
        if len(gram) == 1:
            return (counts[1].get(gram, 0) + 0.5) / total
        shorter, c = chance(gram[1:]), counts[len(gram)].get(gram, 0)
        if gram[:-1] not in contexts:
            return shorter
        whole, less = contexts[gram[:-1]]
        return (c - off[len(gram)][min(c, 3) - 1] if c else 0) / whole + less / whole * shorter

    losses = []
    for text in asked:
        own = symbols(text)
        each = [-np.log(chance(tuple(own[k:k + order]))) for k in range(len(own) - order + 1)]
        losses.append(np.exp(sum(each) / len(each)))
    return losses


@pytest.mark.parametrize("rows", [1_000_000, 300])
def test_perplexities_are_those_of_a_plain_model(spark, monkeypatch, rows):
    monkeypatch.setattr("lectern.llm.quality.SHARD_ROWS", rows)  # one shard, or many
    texts = [t or "" for t in some_texts(20) if len(t or "") < 5000]
    asked = [*texts[:10], "", "quite unlike it", "aaa aaa aaa aaa", "é\x00"]
    docs = make_docs(spark, asked + [None] + asked[:1]).repartition(2)
    got = {r.doc_id: r.perplexity for r in perplexities(docs, make_docs(spark, texts).repartition(3)).collect()}
    assert len(got) == len(asked) + 2
    assert [got[k] for k in range(len(got))] == pytest.approx(plain_kneser_ney(texts, asked + ["", asked[0]]))


def test_grams_of_many_texts_take_little_memory():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["some", "words", "over", "and", "again"], k=400)) for _ in range(500)] + [None, ""]
    column = pa.array(texts)
    tracemalloc.start()
    known, parts = quality.distinct_grams(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(parts) > 1 and peak < 25 * column.nbytes
    found = np.concatenate([known[own][place] for own, place, _ in parts])
    assert (found == np.concatenate([byte_grams(x, quality.ORDER)[0] for x in slices(column, lower=False)]).view(np.int64)).all()
    assert sum(len(starts) - 1 for _, _, starts in parts) == len(texts)


def test_stages_take_odd_and_empty_tables(spark, scratch):
    rows = [(1, "One text of good words, twice.", "en", "a", 5), (1, "One text of good words, twice.", "en", "a", 5), (2, None, None, None, None),
            (3, "", "en", None, 0), (None, "no id", "xx", None, None), (4, "y" * 200_000, "en", None, None)]
    spark.createDataFrame([(1, 1, 0), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, None), (None, "good words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for data in (rows, []):
        docs = spark.createDataFrame(data, DOCS).withColumns({c: F.lit(1) for c in ("overlap", "kept", "n", "size", "_x")})
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            if name != "packing":
                assert out.columns == docs.columns or name in ("decontamination", "toxicity")
            assert (out.count() > 0) == bool(data), name
    kept = keep_good(spark.createDataFrame(rows, DOCS), spark.read.parquet(f"{scratch}/labels.parquet")).select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 1, 2, 3]  # all but one letter over and over


def test_queries_run_on_the_smallest_dataset(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.judged_documents, queries.text_probabilities, queries.benchmark_overlaps, queries.document_shards,
                  queries.near_duplicate_documents, queries.toxic_documents):
        assert query(spark, folder).count() == documents
    assert queries.archived_pages(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    for query in (queries.packed_documents, queries.dialogue_perspectives, queries.similar_vectors, corpus_pipeline.run):
        assert query(spark, folder).count() > 0
