"""Groups of rows in sorted tasks, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import shared_root


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole runs of equal ``key`` (a non-null integer) from the sorted batches of a task.

    Yields tables with the position where each of their runs starts, plus the end.
    A run is never divided; only one table and the next batch are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and keys[-1] == held[-1].column(key)[-1].as_py():
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut or held:
            yield _with_starts(pa.Table.from_batches([*held, batch.slice(0, cut)]), key)
        held = [batch.slice(cut)]
    if held:
        yield _with_starts(pa.Table.from_batches(held), key)


def _with_starts(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected ``links`` (a long, b long): node, component (its smallest node).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The links
    never leave the executors, and each round is checkpointed to the shared
    folder, so a lost executor costs one round at most.  The number of rounds
    grows with the logarithm of the longest path.
    """
    shared_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")),
        )).alias("x")).select("x.*")
        stars = small.where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
