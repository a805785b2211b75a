"""Text probability by partial matching, trained on the corpus itself.

A trie of byte contexts, five bytes deep, holds how often each byte follows.  The
probability of a byte starts at the longest context that the trie knows; a byte
never seen there escapes to the context shortened by a byte.  Symbols that the
longer context knows are excluded from the shorter one, since the escape rules
them out.  Half a count of each known symbol pays for the escape.

The trie holds every byte gram of every training text, so it grows with the corpus.
It is sharded by the two bytes before the last one: all contexts of a gram that are
at least two bytes long lie in the gram's shard, and the shorter ones, few for any
corpus, belong to each.  A pair of bytes with more grams than a shard holds is divided
further by the byte before the pair; each of its shards has the pair's own context.
The probabilities of frequent grams are worked out once and sent to all tasks; the
other grams of every document are looked up in their shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.text import SPACED, byte_grams, find_words, slices
from lectern.session import shared_root

ORDER = 6  # a byte and the five before it
GRAMS = 1 << 23  # grams that make up one in so many of all bytes are sent to all tasks
SHARD = 1 << 19  # counts in a shard of the trie
ASKED = 1 << 21  # grams that are looked up in a shard at once
PAIR = (1 << 18) - 1
WORDS = 1 << 20  # words that make up one in so many of all tokens are sent to all tasks
HELD = 1 << 19  # counts that a task holds before it hands them on
SYMBOLS = 257
END = np.uint64(0)


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 9 * order) - 1)


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def count_corpus(docs: DataFrame) -> DataFrame:
    """kind, key, n: counts of all words (kind 0, by hash) and byte grams (kind is their length) of ``docs``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: [], ORDER: []}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for kind, parts in held.items():
                if parts:
                    keys, counts = _sum(*(np.concatenate(x) for x in zip(*parts)))
                    while True:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                            ["kind", "key", "n"])
                        if kind < 2:
                            break
                        kind -= 1
                        keys, counts = _sum(keys & _mask(kind), counts)
                    parts.clear()

        size = 0
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = find_words(texts, SPACED).hashes
                ends = np.full(texts.last - texts.first, END)
                for kind, keys in ((0, np.concatenate([words, ends])), (ORDER, byte_grams(texts, ORDER)[0])):
                    held[kind].append(np.unique(keys, return_counts=True))
                    size += len(held[kind][-1][0])
                if size > 4 * HELD:
                    for kind, parts in held.items():
                        held[kind] = [_sum(*(np.concatenate(x) for x in zip(*parts)))]
                    size = sum(len(p[0][0]) for p in held.values())
                    if size > HELD:
                        yield from hand_on()
                        size = 0
        yield from hand_on()

    parts = docs.select(F.col("text").cast("string")).mapInArrow(task, "kind int, key long, n long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


class Trie:
    """The context trie as sorted arrays, one set for each depth."""

    def __init__(self, grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        self.grams = {k: (np.append(keys, ~np.uint64(0)), np.append(n, 0)) for k, (keys, n) in grams.items()}
        self.contexts = {}
        for depth in range(ORDER):
            keys, n = grams[depth + 1]
            context = keys >> np.uint64(9)
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(keys)])
            known = np.diff(np.append(first, len(keys)))
            context = context[first]
            add = lambda x: np.add.reduceat(x, first) if len(first) else x[:0]
            shorter = add(self.count(depth, keys & _mask(depth))) if depth else np.zeros(len(first), np.int64)
            self.contexts[depth] = tuple(np.append(x, x.dtype.type(fill)) for x, fill in (
                (context, np.iinfo(np.uint64).max), (add(n), 0), (known, 0), (shorter, 0)))

    @classmethod
    def of(cls, short: pa.Table, shard: pa.Table) -> Trie:
        """The part of the trie in a shard, from kind, key and n of the ``short`` grams and of its own."""
        kind, key, n = (np.concatenate([t.column(c).to_numpy() for t in (short, shard)]) for c in ("kind", "key", "n"))
        order = np.lexsort((key, kind))
        key, n, ends = key[order].view(np.uint64), n[order], np.searchsorted(kind[order], np.arange(1, ORDER + 2))
        return cls({k: (key[ends[k - 1]:ends[k]], n[ends[k - 1]:ends[k]]) for k in range(1, ORDER + 1)})

    def count(self, order: int, keys: np.ndarray) -> np.ndarray:
        known, n = self.grams[order]
        at = np.searchsorted(known, keys)
        return np.where(known[at] == keys, n[at], 0)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last symbol of each gram after the others."""
        out, open_ = np.zeros(len(grams)), np.ones(len(grams), dtype=bool)
        ruled_out, symbols = np.zeros(len(grams)), np.zeros(len(grams))
        for depth in reversed(range(ORDER)):
            rows = np.flatnonzero(open_)
            gram = grams[rows] & _mask(depth + 1)
            keys, seen, known, shorter = self.contexts[depth]
            at = np.searchsorted(keys, gram >> np.uint64(9))
            met = (keys[at] == gram >> np.uint64(9)) & (known[at] > 0)
            rows, gram, at = rows[met], gram[met], at[met]
            left = seen[at] - ruled_out[rows]
            mass = left - (known[at] - symbols[rows]) / 2
            n = self.count(depth + 1, gram)
            room = np.maximum(left, 1e-9)
            hit = n > 0
            out[rows] += np.log10(np.where(hit, (n - 0.5) / room, np.clip(1 - mass / room, 1e-12, 1)))
            open_[rows[hit]] = False
            ruled_out[rows], symbols[rows] = shorter[at], known[at]
        out[open_] -= np.log10(np.maximum(SYMBOLS - symbols[open_], 1))
        return out


class Scorer:
    """Probabilities of the frequent grams, NaN for others; remembers those it has met in a table of fixed size."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray, bits: int = 21) -> None:
        self.grams, self.logs, self.shift = np.append(grams, ~np.uint64(0)), np.append(logs, np.nan), np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        out = self.values[slots]
        new = np.flatnonzero(self.keys[slots] != grams)
        if len(new):
            own, where = np.unique(grams[new], return_inverse=True)
            at = np.searchsorted(self.grams, own)
            out[new] = np.where(self.grams[at] == own, self.logs[at], np.nan)[where]
            self.keys[slots[new]], self.values[slots[new]] = grams[new], out[new]
        return out


class Shards:
    """The shards of the trie, from the number of grams after each pair of bytes."""

    def __init__(self, pairs: np.ndarray, grams: np.ndarray) -> None:
        order = np.argsort(pairs)
        before = np.cumsum(grams[order]) - grams[order]
        self.first, self.pieces = np.zeros(PAIR + 1, np.int32), np.ones(PAIR + 1, np.int32)
        self.first[pairs[order]] = before // SHARD
        self.pieces[pairs] = grams // SHARD + 1
        self.count = int((self.first + self.pieces).max())

    def of(self, grams: np.ndarray) -> np.ndarray:
        pair = (grams >> np.uint64(9) & np.uint64(PAIR)).astype(np.int64)
        return self.first[pair] + (grams >> np.uint64(27) & np.uint64(511)).astype(np.int64) % self.pieces[pair]


def _by_shard(grams: np.ndarray, doc: np.ndarray, size: int, dealt: Shards) -> pa.ListArray:
    """For each of ``size`` documents, its grams in a list for each shard that they need."""
    shards = dealt.count
    place = doc * shards + dealt.of(grams)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(place)])
    lists = pa.ListArray.from_arrays(np.append(first, len(place)).astype(np.int32), pa.array(grams[order].view(np.int64)))
    rows = pa.StructArray.from_arrays([pa.array((place[first] % shards).astype(np.int32)), lists], ["shard", "grams"])
    return pa.ListArray.from_arrays(np.searchsorted(place[first], np.arange(size + 1) * shards).astype(np.int32), rows)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under the trie, beside that under counts of words.

    Returns doc_id, learned, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (add-one word counts) and score.  ``learn`` picks the training rows by
    doc_id; a null there means no.  A-Z count as a-z.  Tokens are words parted by white
    space and one end; a null or empty text is its end alone.  Rows that repeat are
    scored each; other columns are ignored.  Without any training text, every
    symbol is equally likely.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learned"))
    counts = count_corpus(docs.where("learned")).checkpoint()
    totals = {kind: (int(n), types) for kind, n, types in counts.groupBy("kind").agg(F.sum("n"), F.count("*")).collect()}
    n_words, n_types = totals.get(0, (0, 0))
    n_bytes = totals.get(1, (0, 0))[0]
    frequent = F.col("n") * WORDS >= n_words
    words = counts.where("kind = 0").where(frequent).select("key", "n").toArrow()  # at most WORDS
    key = words.column("key").to_numpy().view(np.uint64)
    order = np.argsort(key)
    short = counts.where("kind in (1, 2)").toArrow()  # at most one for each pair of symbols
    long = counts.where("kind > 2").withColumn("pair", F.shiftright("key", 9).bitwiseAND(PAIR))
    pairs = long.groupBy("pair").count().toArrow()  # one row for each pair of symbols
    pair, grams = (pairs.column(c).to_numpy() for c in ("pair", "count"))
    dealt = Shards(pair, grams)
    places = spark.createDataFrame(pa.table({"pair": pair, "first": dealt.first[pair], "pieces": dealt.pieces[pair]}))
    piece = F.shiftright("key", 27).bitwiseAND(511) % F.col("pieces")
    every = F.sequence(F.lit(0).cast("long"), F.col("pieces").cast("long") - 1)
    long = long.join(places, "pair").withColumn(
        "piece", F.explode(F.when(F.col("kind") == 3, every).otherwise(F.array(piece)))
    ).select("kind", "key", "n", (F.col("first") + F.col("piece")).cast("int").alias("shard"))
    least = n_bytes / GRAMS

    def score_frequent(shard: pa.Table) -> pa.Table:
        kind, key, n = (shard.column(c).to_numpy() for c in ("kind", "key", "n"))
        key = key[(kind == ORDER) & (n >= least)]
        return pa.table({"key": key, "log": Trie.of(short, shard).log10(key.view(np.uint64))})

    often = long.groupBy("shard").applyInArrow(score_frequent, "key long, log double").toArrow().sort_by("key")  # at most GRAMS
    shared = spark.sparkContext.broadcast((
        np.append(key[order], ~np.uint64(0)), np.append(words.column("n").to_numpy()[order], 0),
        often.column("key").to_numpy().view(np.uint64), often.column("log").to_numpy()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, grams, logs = shared.value
        scorer, row = Scorer(grams, logs), TaskContext.get().partitionId() << 33
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = find_words(texts, SPACED)
                size = texts.last - texts.first
                tokens = np.insert(words.hashes, words.starts[1:], END)
                starts = words.starts + np.arange(size + 1)
                at = np.searchsorted(known, tokens)
                n = np.where(known[at] == tokens, often[at], 0)
                rare = n == 0
                chars, first = byte_grams(texts, ORDER)
                score = scorer(chars)
                asked = np.flatnonzero(np.isnan(score))
                score[asked] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + size)), pa.array(np.diff(starts)),
                     pa.array(np.add.reduceat(~rare, starts[:-1], dtype=np.int64)), pa.array(np.add.reduceat(np.log10(n + 1.0), starts[:-1])),
                     pa.array(np.add.reduceat(score, first[:-1])),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare)])[starts].astype(np.int32), pa.array(tokens[rare].view(np.int64))),
                     _by_shard(chars[asked], np.searchsorted(first, asked, "right") - 1, size, dealt),
                     *(batch.column(k).slice(texts.first, size) for k in (1, 2))],
                    ["row", "n_tokens", "known", "logs", "score", "rare", "asked", "doc_id", "learned"])
                row += size

    scored = docs.select("text", "doc_id", "learned").mapInArrow(
        task, "row long, n_tokens long, known long, logs double, score double, rare array<long>, "
              "asked array<struct<shard: int, grams: array<long>>>, doc_id long, learned boolean"
    ).checkpoint()

    def score_rest(shard: pa.Table, asked: pa.Table) -> pa.Table:
        lists = asked.column("grams").combine_chunks()
        own, where = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        first = np.cumsum([0, *lists.value_lengths().to_numpy()])[:-1]
        logs = Trie.of(short, shard).log10(own)[where]
        return pa.table({"row": asked.column("row"), "gram_logs": np.add.reduceat(logs, first) if len(first) else logs})

    asked = scored.select("row", F.inline("asked"))
    parts = (asked.agg(F.sum(F.size("grams"))).first()[0] or 0) // (dealt.count * ASKED) + 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    spread = long.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    grams = spread.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(score_rest, "row long, gram_logs double")
    words = scored.select("row", F.explode("rare").alias("key")).join(
        counts.where("kind = 0").where(~frequent).select("key", "n"), "key")
    rest = (
        words.select("row", F.lit(1).alias("more"), F.log10(F.col("n") + 1).alias("more_logs"), F.lit(0.0).alias("gram_logs"))
        .union(grams.select("row", F.lit(0), F.lit(0.0), "gram_logs"))
        .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_logs", "gram_logs")))
    )
    part = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rare", "asked").join(rest, "row", "left").select(
        "doc_id", "learned", "n_tokens", part("known", "more").alias("n_known"), F.lit(n_words).cast("long").alias("train_tokens"),
        (part("logs", "more_logs") - F.col("n_tokens") * float(np.log10(n_words + n_types + 1))).alias("base_score"),
        part("score", "gram_logs").alias("score"))
