"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles.  Two documents are linked
when the similarity (intersection over union) of their sets reaches a
threshold; linked documents form components.

1. Each document gets minima of many hash functions over its set.  Bands of
   four minima make bucket keys; of every minimum only the low bits are kept,
   packed into planes of bits.  The number of bands follows from the
   threshold, so that a pair at the threshold misses all of them with a
   chance below one in a million.
2. Documents with equal sets become one representative.
3. Within each bucket, similarity is estimated from counts of equal low bits,
   corrected for chance collisions.  Documents that may be linked are joined
   to one candidate cluster by as few links as a tree needs; pairs are never
   written out.
4. Each cluster's texts are read again and compared on their full sets.  A
   search outwards from one document visits every document that it reaches,
   so no link that matters is missed.  Clusters beyond ``CHUNK`` documents are
   compared in chunks, each with the same few probes, which joins most of a
   group of copies in time linear to its size.  What stays apart from the largest
   part is then compared with all of the cluster, in pairs of chunks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.groups import connected_components, runs
from lectern.llm.text import SPACED, find_words, mix, slices, windows
from lectern.session import shared_root

ROWS = 4  # minima in a band
BITS = 4  # low bits kept of a minimum
MISS = 1e-6  # chance that a pair at the threshold shares no band
SLACK = 0.2  # an estimate may fall short by so much: over four standard errors
RUN = 2000  # a bucket with more documents counts as one candidate cluster
CHUNK = 1000  # documents of a cluster that are compared in one task
PROBES = 16  # documents of a larger cluster that are compared with all its others


def bands_for(threshold: float) -> int:
    """Bands needed for the chance ``MISS``."""
    return max(1, math.ceil(math.log(MISS) / math.log1p(-min(threshold, 0.99) ** ROWS)))


def _sketch(sets: np.ndarray, factors: np.ndarray, bands: int) -> tuple[np.ndarray, bytes]:
    """Band keys and packed low bits of one document's set."""
    minima = np.full(len(factors), np.iinfo(np.uint64).max)
    for part in np.array_split(sets, len(sets) // 4096 + 1):
        np.minimum(minima, (part[None, :] * factors[:, None]).min(axis=1), out=minima)
    minima = mix(minima)
    keys = np.arange(bands, dtype=np.uint64)
    for row in minima.reshape(bands, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    planes = (minima[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return keys.view(np.int64), np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def sketches(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, set_hash (null without words), bands and low bits of every document."""
    bands = bands_for(threshold)
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, starts = windows(find_words(texts, SPACED), shingle_words)
                rows = []
                for a, b in zip(starts[:-1], starts[1:]):
                    own = np.unique(hashes[a:b])
                    if len(own):
                        rows.append((len(own), hashlib.blake2b(own, digest_size=16).digest(), *_sketch(own, factors, bands)))
                    else:
                        rows.append((0, None, None, None))
                n, sets, keys, low = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(rows)), pa.array(n, pa.int64()), pa.array(sets, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(low, pa.binary())],
                    ["doc_id", "n_shingles", "set_hash", "bands", "low"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        task, "doc_id long, n_shingles long, set_hash binary, bands array<long>, low binary")


def _close(low: np.ndarray, one: np.ndarray, count: int, least: float) -> np.ndarray:
    """Which of the signatures ``low`` may reach the similarity ``least`` with ``one``."""
    differ = np.bitwise_or.reduce(low ^ one, axis=-2)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / count
    by_chance = 0.5 ** BITS
    return (equal - by_chance) / (1 - by_chance) >= least


def _reach(n: int, near) -> np.ndarray:
    """Component label (smallest position) of n items; ``near(i, others)`` tells which others link with i."""
    label, left = np.arange(n), np.arange(n)
    while len(left):
        root, left, edge = left[0], left[1:], [left[0]]
        while edge and len(left):
            found = near(edge.pop(), left)
            edge.extend(left[found])
            label[left[found]] = root
            left = left[~found]
    return label


def candidate_clusters(kept: DataFrame, threshold: float) -> DataFrame:
    """doc_id, cluster: documents of ``kept`` (doc_id, low, bands) that may be linked, directly or by others."""
    count, least = bands_for(threshold) * ROWS, threshold - SLACK

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in runs(batches, "key"):
            ids, first = table.column("doc_id").to_numpy(), table.column("first").to_numpy()
            low = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint8).reshape(len(ids), BITS, -1)
            size = table.column("size").to_numpy()
            to = np.where(size > RUN, first, ids)
            second = starts[:-1][(np.diff(starts) == 2) & (size[starts[:-1]] == 2)] + 1
            near = second[_close(low[second], low[second - 1], count, least)]
            to[near] = ids[near - 1]
            for a, b in zip(starts[:-1], starts[1:]):
                if 2 < b - a <= RUN and size[a] <= RUN:
                    own = low[a:b]
                    to[a:b] = ids[a:b][_reach(b - a, lambda i, others: _close(own[others], own[i], count, least))]
            moved = to != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(to[moved])], ["a", "b"])

    rows = kept.select("doc_id", "low", F.explode("bands").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).where("size > 1")
    links = (
        rows.join(buckets, "key")
        .repartition("key", F.expr(f"pmod(doc_id, size div {RUN} + 1)"))
        .sortWithinPartitions("key")
        .mapInArrow(task, "a long, b long")
    )
    return connected_components(links).toDF("doc_id", "cluster")


def confirmed_components(docs: DataFrame, clusters: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """doc_id, component (smallest doc_id): candidates linked on the full sets of their texts."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in runs(batches, "task"):
            ids = table.column("doc_id").to_numpy()
            for a, b in zip(starts[:-1], starts[1:]):
                parts = [windows(find_words(texts, SPACED), shingle_words)
                         for texts in slices(table.column("text").slice(a, b - a).combine_chunks())]
                sets = [np.unique(h[i:j]) for h, at in parts for i, j in zip(at[:-1], at[1:])]
                label = ids[a:b][_reach(b - a, _linked(sets, threshold))]
                moved = label != ids[a:b]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][moved]), pa.array(label[moved])], ["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(dealt: DataFrame) -> DataFrame:
        return texts.join(dealt, "doc_id").repartition("task").sortWithinPartitions("task", "doc_id").mapInArrow(task, "a long, b long")

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    placed = clusters.join(sizes, "cluster")
    probe = F.pmod(F.xxhash64("doc_id", F.lit("probe")), F.greatest(F.lit(1), F.expr(f"chunks * {CHUNK} div {PROBES}"))) == 0
    chunks = F.when(probe, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), "chunks")))
    found = connected_components(compare(placed.select("doc_id", "cluster", F.explode(chunks).alias("chunk")).select(
        "doc_id", F.xxhash64("cluster", "chunk").alias("task")))).toDF("doc_id", "component")
    rest = _between_parts(placed.where("chunks > 1").join(found, "doc_id", "left").select(
        "doc_id", "cluster", F.coalesce("component", "doc_id").alias("part")))
    if rest.isEmpty():
        return found
    return connected_components(found.toDF("a", "b").union(compare(rest))).toDF("doc_id", "component")


def _between_parts(parts: DataFrame) -> DataFrame:
    """doc_id, task: every two documents of a cluster meet in a task, unless both are in its largest part.

    ``parts`` has doc_id, cluster and part.  A cluster of one part has no rows.
    """
    sizes = parts.groupBy("cluster", "part").count().groupBy("cluster").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / CHUNK).alias("loose"), F.ceil(F.max("count") / CHUNK).alias("firm"))
    is_loose, place = F.col("part") != F.col("main"), F.xxhash64("doc_id")
    own = F.when(is_loose, F.pmod(place, "loose")).otherwise(F.col("loose") + F.pmod(place, "firm"))
    others = F.sequence(F.lit(0), F.col("loose") - 1 + F.when(is_loose, F.col("firm")).otherwise(0))
    return parts.join(sizes.where("loose > 0"), "cluster").select("doc_id", "cluster", own.alias("own"), F.explode(others).alias("other")).select(
        "doc_id", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("task"))


def _linked(sets: list[np.ndarray], threshold: float):
    """A test of one set against others: is 100 * intersection at least 100 * threshold * union?"""
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    terms, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks, percent = np.zeros(len(terms), dtype=np.int64), round(100 * threshold)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        fits = (100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
        found, some = np.zeros(len(others), dtype=bool), others[fits]
        if len(some):
            mine = codes[starts[i]:starts[i + 1]]
            marks[mine] = 1
            if len(some) * 2 > len(sets):
                shared = np.add.reduceat(marks[codes], starts[:-1])[some]
            else:
                shared = np.array([marks[codes[starts[j]:starts[j + 1]]].sum() for j in some])
            marks[mine] = 0
            found[fits] = 100 * shared >= percent * (size[some] + size[i] - shared)
        return found

    return near


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text; others are ignored).

    ``component_id`` is the smallest doc_id that links reach, the row's own included;
    ``kept`` marks the document with that id.  ``threshold`` is taken in whole
    percent.  A text of fewer words than a shingle is one shingle; null and wordless
    texts have none and link with nothing.  Rows that repeat a doc_id are one document
    of several texts.  A row without doc_id is kept and has no component.
    """
    shared_root(docs.sparkSession)
    seen = sketches(docs, shingle_words, threshold).checkpoint()
    classes = seen.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "bands", "low")).alias("kept")).select("set_hash", "kept.*")
    clusters = candidate_clusters(classes, threshold)
    components = confirmed_components(docs, clusters, shingle_words, threshold)
    classes = classes.select("set_hash", F.col("doc_id").alias("first"))
    component = F.coalesce("component", "first", "doc_id")
    return (
        seen.select("doc_id", "n_shingles", "set_hash")
        .join(classes, "set_hash", "left")
        .join(components.withColumnRenamed("doc_id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
