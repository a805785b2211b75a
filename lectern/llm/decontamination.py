"""Benchmark passages found in training text and cut out of it.

Each batch of documents that a task reads is a shard with an FM-index of its
own.  Before indexing, words that no benchmark item has become breaks, and
stretches between breaks that are shorter than every phrase are left out: no
phrase can lie in them.  Phrases whose words all occur are searched backwards,
many at once, their occurrences located, and the words they cover merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.fm_index import FMIndex
from lectern.llm.text import ALPHANUMERIC, find_words, slices
from lectern.session import shared_root

PART_BYTES = 64 << 20  # benchmark text that tasks hold at once
CHUNK = 1 << 16  # phrases searched at once
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


class Phrases(NamedTuple):
    """Phrases of some benchmark items, as places in the line of all their words."""

    known: np.ndarray  # hashes of the distinct words, sorted
    words: np.ndarray  # every word's number: its place in ``known`` plus 2
    length: np.ndarray  # words in the phrase that starts at each word, 0 for none
    first: np.ndarray  # first word of each item
    ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        hashes, count = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for texts in slices(items.column("text").combine_chunks()) if items.num_rows else []:
            words = find_words(texts, ALPHANUMERIC)
            hashes.append(words.hashes)
            count.append(np.diff(words.starts))
        known, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        count = np.concatenate(count)
        first = np.cumsum(count) - count
        left = np.repeat(first + count, count) - np.arange(len(numbers))  # words from here to the item's end
        whole = np.repeat(count < window, count) & (left == np.repeat(count, count))
        length = np.where(left >= window, window, np.where(whole, left, 0))
        return cls(known, (numbers + 2).astype(np.int32), length.astype(np.int16), first, items.column("item_id").to_pylist())

    def possible(self, symbols: np.ndarray) -> np.ndarray:
        """Places of the phrases whose words all occur among ``symbols``."""
        absent = np.ones(len(self.known) + 2, dtype=bool)
        absent[symbols] = False
        before = np.concatenate([[0], np.cumsum(absent[self.words], dtype=np.int32)])
        at = np.flatnonzero((self.length > 0) & ~absent[self.words])
        return at[before[at + self.length[at]] == before[at]]

    def rows(self, at: np.ndarray) -> np.ndarray:
        """The phrases at the given places, one a row, filled up with 0 on the left."""
        length = self.length[at].astype(np.int64)[:, None]
        width = int(length.max())
        step = np.arange(width) - width + length
        return np.where(step >= 0, self.words[at[:, None] + np.maximum(step, 0)], 0).astype(np.int64)

    def item(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, at, "right") - 1


def _stretches(hashes: np.ndarray, starts: np.ndarray, known: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions, and their numbers, of stretches of known words; each ends with a break (position -1, number 1)."""
    code = np.searchsorted(known, hashes)
    code[code == len(known)] = 0
    fits = known[code] == hashes
    edge = np.zeros(len(hashes) + 1, dtype=bool)
    edge[starts] = edge[0] = edge[-1] = True
    edge[1:-1] |= fits[1:] != fits[:-1]
    begin = np.flatnonzero(edge)
    size = np.diff(begin)
    keep = (size >= shortest) & fits[np.minimum(begin[:-1], len(fits) - 1)]
    begin, size = begin[:-1][keep], size[keep] + 1
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    ends = at == np.repeat(size, size) - 1
    position = np.where(ends, -1, np.repeat(begin, size) + at)
    return position, np.where(ends, 1, code[position] + 2)


def _occurrences(position: np.ndarray, symbols: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First word of every occurrence, and the place of its phrase, some phrases at a time."""
    possible = phrases.possible(symbols)
    index = FMIndex(symbols) if len(possible) else None
    for chunk in range(0, len(possible), CHUNK):
        at = possible[chunk:chunk + CHUNK]
        low, high = index.search(phrases.rows(at))
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield position[index.locate(rows)], np.repeat(at, count)


def _cut(column: pa.Array, spans: list[list[tuple[int, int]]]) -> pa.Array:
    """The texts without their spans."""
    if not any(spans):
        return column
    texts = column.to_pylist()
    for d, removed in enumerate(spans):
        if removed:
            data = texts[d].encode()
            edges = [0, *(edge for span in removed for edge in span), len(data)]
            texts[d] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.array(texts, column.type)


def _search(docs: DataFrame, phrases: Phrases, name: str, keep: bool, cut: bool) -> DataFrame:
    """``docs`` with the overlaps of these phrases joined to those that the column ``name`` holds already."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(phrases))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(*shared.value)
        shortest = int(phrases.length[phrases.length > 0].min()) if len(phrases.words) else 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(batch.schema.names, batch.columns))
            text, earlier = columns.pop("text"), columns.pop(name, None)
            found = []
            for texts in slices(text):
                words = find_words(texts, ALPHANUMERIC)
                count = np.diff(words.starts)
                origin = np.repeat(texts.starts[:-1], count)
                found.append((words.hashes, (words.begin - origin).astype(np.int32), (words.end - origin).astype(np.int32), count))
            hashes, begin, end, count = (np.concatenate(x) for x in zip(*found))
            starts = np.concatenate([[0], np.cumsum(count)])
            change, items = np.zeros(len(hashes) + 1, dtype=np.int64), [set() for _ in range(batch.num_rows)]
            position, symbols = _stretches(hashes, starts, phrases.known, shortest) if shortest and len(hashes) else ((), ())
            for at, phrase in _occurrences(position, symbols, phrases) if len(position) else ():
                np.add.at(change, at, 1)
                np.add.at(change, at + phrases.length[phrase], -1)
                doc = np.searchsorted(starts, at, "right") - 1
                for d, i in np.unique(np.stack([doc, phrases.item(phrase)]), axis=1).T.tolist():
                    items[d].add(phrases.ids[i])
            for d, known in enumerate(earlier.to_pylist() if earlier is not None else ()):
                items[d].update(known["items"])
                for span in known["spans"]:
                    first, last = np.searchsorted(begin[starts[d]:starts[d + 1]], [span["start"], span["stop"]]) + starts[d]
                    change[first] += 1
                    change[last] -= 1
            hit = np.cumsum(change)[:-1] > 0
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[starts])
            spans = [[] for _ in items]
            for d in np.flatnonzero(n_hit):
                at = np.flatnonzero(hit[starts[d]:starts[d + 1]]) + starts[d]
                gap = np.flatnonzero(np.diff(at) != 1)
                spans[d] = list(zip(begin[at[np.append(0, gap + 1)]].tolist(), end[at[np.append(gap, -1)]].tolist()))
            overlap = pa.StructArray.from_arrays(
                [pa.array(count), pa.array(n_hit), pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
                 pa.array([[{"start": a, "stop": b} for a, b in x] for x in spans], SPANS)],
                ["n_words", "n_hit", "items", "spans"])
            columns |= {"text": _cut(text, spans) if cut else text} if keep else {}
            yield pa.RecordBatch.from_pydict(columns | {name: overlap})

    fields = [f for f in docs.schema if f.name not in ("text", name)] + [T.StructField("text", T.StringType())] * keep
    overlap = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>"
    return docs.mapInArrow(task, T.StructType([*fields, T.StructField(name, T._parse_datatype_string(overlap))]))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False, name: str = "overlap") -> DataFrame:
    """Add the column ``name`` to ``docs``: n_words, n_hit, items (sorted ids as text) and spans of bytes to remove.

    Words are runs of letters, digits and characters outside ASCII, compared with A-Z
    lower-cased.  A phrase is ``window`` consecutive words of a benchmark item, or
    all of a shorter item's words; a document word inside any occurrence is hit.
    Spans (start, stop exclusive, in the UTF-8 text) join hit words that follow each
    other.  The column ``text`` is left out, or with ``cut`` returned without the
    spans.  Null and wordless texts have no words and lose nothing.  Items without id
    hit words but are not listed.  An earlier column ``name`` is replaced.

    Tasks hold the benchmark in memory.  One of more than 64 MB is taken in parts: the
    documents pass once for each, and nothing is cut before all parts have been searched.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 if size <= PART_BYTES else 2 * size // PART_BYTES + 1  # half full, since a hash deals the items
    items = items.distinct().withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    docs = docs.drop(name).withColumn("text", F.col("text").cast("string"))
    for part in range(parts):
        last = part == parts - 1
        phrases = Phrases.of(items.where(F.col("part") == part).toArrow(), window)
        docs = _search(docs, phrases, name, keep=cut or not last, cut=cut and last)
        if not last:
            shared_root(spark)
            docs = docs.checkpoint()
    return docs
