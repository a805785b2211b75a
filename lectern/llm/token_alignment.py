"""Two tokenizers aligned over a corpus, each distinct text only once.

Where a token of A and a token of B end at the same byte, the two are linked, and the text falls
into groups that both tokenizers agree on.  Copies of a text are found by a shuffle on the whole text;
one of them is tokenised, and its links count as often as the text occurs.  Of two linked tokens one
ends with the other, so there can be no more kinds of pairs than the vocabularies have token endings:
the table of pair counts is bounded by them, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.packing import SPLIT
from lectern.llm.text import slices
from lectern.session import job_folder

SPACE = "▁"  # how the pieces of B write a space
PAIR_BITS = 20  # an id takes so many bits of a pair


class Aligner:
    """Tokenises and aligns many texts at once."""

    def __init__(self, ranks_a: bytes, model_b: bytes) -> None:
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_a.splitlines())}
        self.a = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_b = [self._piece(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = np.zeros(max(table.values()) + 1, np.int64), np.array([len(x) for x in self.bytes_b])
        for token, number in table.items():
            self.size_a[number] = len(token)
        self.marks = [f"{i}{mark}" for mark, n in ((",", len(self.size_a)), ("|", len(self.size_a)), (",", len(self.size_b)), (";", len(self.size_b)))
                      for i in range(n)]

    @staticmethod
    def _piece(piece: str) -> bytes:
        code = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(code[1], 16)]) if code else piece.replace(SPACE, " ").encode()

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
        """Per text its tokens of A and of B, its links and its groups; and all links as text and pair.

        A text that is empty, or whose tokens of B don't spell it, has none.
        """
        tokens_a, tokens_b = [self.a.encode_ordinary(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            if not text or b"".join(map(self.bytes_b.__getitem__, tokens_b[k])) != f" {text}".encode():
                tokens_a[k] = tokens_b[k] = []
        count_a, count_b = (np.array([len(x) for x in t]) for t in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(t), np.int64, n.sum()) for t, n in ((tokens_a, count_a), (tokens_b, count_b)))
        # Both spell the same bytes, so ends are comparable across all texts, and every text ends a group.
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        # Groups written in order: a group's tokens of A, then those of B.
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, at_b + 1)[np.cumsum(last_a) - last_a]] = a + last_a * len(self.size_a)
        order[np.arange(len(b)) + np.append(at_a + 1, 0)[np.cumsum(last_b) - last_b]] = b + last_b * len(self.size_b) + 2 * len(self.size_a)
        order, stops = order.tolist(), np.append(0, np.cumsum(count_a + count_b)).tolist()
        groups = ["".join(map(self.marks.__getitem__, order[x:y]))[:-1] for x, y in zip(stops, stops[1:])]
        text = np.repeat(np.arange(len(texts)), count_a)[at_a]
        return count_a, count_b, np.bincount(text, minlength=len(texts)), groups, text << 2 * PAIR_BITS | a[at_a] << PAIR_BITS | b[at_b]


def align_tokenizers(docs: DataFrame, ranks_a: str, model_b: str, with_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Measures per document, and counts of the linked pairs over the whole corpus.

    ``ranks_a`` is a byte-level vocabulary in tiktoken's format, ``model_b`` a SentencePiece model that puts
    a space before the text; A reads the text with that space.  The first table has doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair is the commonest of its token of B, ties
    included), count_sum (the links' corpus-wide counts), groups_sha256, and with ``with_groups`` the
    groups themselves, as ``a1,a2|b1;a3|b2``.  The second has a, b, count and best.  A text that is null or
    empty, or that a tokenizer changes, has no tokens.  Rows that repeat count each.
    """
    spark = docs.sparkSession
    with open(ranks_a, "rb") as a, open(model_b, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))  # vocabularies, whatever the data's size
    folder = job_folder(spark, "token_alignment")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.unhex(F.md5(text))
    names = ["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times", "groups"][:9 if with_groups else 8]
    kinds = "binary, long, long, long, long, string, array<long>, array<int>, string".split(", ")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for part in slices(batch.column("text"), lower=False):
                rows = batch.slice(part.first, part.last - part.first)
                count_a, count_b, links, groups, pairs = aligner.align(rows.column("text").to_pylist())
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                pairs, times = np.unique(pairs, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(rows.num_rows + 1) << 2 * PAIR_BITS).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs & (1 << 2 * PAIR_BITS) - 1, times.astype(np.int32))]
                columns = [rows.column("text_key"), rows.column("copies"), *map(pa.array, (count_a, count_b, links, digests)), *lists]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(groups)] * with_groups, names)

    distinct = docs.select(text.alias("text")).groupBy("text").agg(F.count("*").alias("copies")).select(key.alias("text_key"), "copies", "text")
    distinct.mapInArrow(tokenise, ", ".join(map(" ".join, zip(names, kinds)))).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("pairs")
            weight = np.repeat(batch.column("copies").to_numpy(), links.value_lengths().to_numpy()) * batch.column("times").flatten().to_numpy()
            pairs, place = np.unique(links.flatten().to_numpy(), return_inverse=True)
            count = np.zeros(len(pairs), np.int64)
            np.add.at(count, place, weight)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "count"])

    texts.select("copies", "pairs", "times").mapInArrow(tally, "pair long, count long").groupBy("pair").agg(
        F.sum("count").alias("count")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs").toPandas().sort_values("pair")  # bounded by the vocabularies' token endings
    counts["b"] = counts["pair"] & ((1 << PAIR_BITS) - 1)
    counts["best"] = counts["count"] == counts.groupby("b")["count"].transform("max")
    shared = spark.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("pair", "count", "best")))

    kept = ["text_key", "n_a", "n_b", "n_groups", "groups_sha256", *names[8:]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            links, times = batch.column("pairs"), batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (times * best[at], times * count[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"{c} {kinds[names.index(c)]}" for c in kept)
    measures = texts.select(*kept, "pairs", "times").mapInArrow(measure, f"{schema}, n_best long, count_sum long")
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key")).join(measures, "text_key").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256", *names[8:])
    best = spark.read.parquet(f"{folder}/pairs").withColumn("b", F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1))
    most = best.groupBy("b").agg(F.max("count").alias("_most"))
    return out, best.join(most, "b").select(F.shiftright("pair", PAIR_BITS).alias("a"), "b", "count", (F.col("count") == F.col("_most")).alias("best"))
