"""Even shards by histogram sort.

Rows are sorted by two 60-bit keys and cut into ranges of nearly equal bytes.
To find the cuts, the exact bytes and rows of every cell of the key range are
counted across all partitions; a cut that would miss its target by more than
the tolerance gets its cell counted again in finer cells.  Only cell counts
reach the driver, at most 4096 for each open cut.  When every cut is settled,
rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT = 12  # bits of a key that one round resolves
LEVELS = 5  # rounds for each of the two keys
PART_ROWS = 20_000
MAX_PARTS = 8_000


def sort_keys(group: str, row: str) -> list:
    """The two sort keys: rows of one ``group`` value lie side by side, ordered by ``row``."""
    return [F.shiftrightunsigned(F.xxhash64(F.col(c)), 4).alias(k) for c, k in ((group, "k1"), (row, "k2"))]


def find_cuts(rows: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, int, int]]:
    """For each target of bytes: the key where to cut, and the rows below it.

    A cut lies between two groups of equal first key unless the group there alone
    exceeds the tolerance; rows that are equal in both keys are never parted.
    """
    spark = rows.sparkSession
    cuts: dict[int, tuple[int, int, int]] = {}
    cells = {(0, 0): (0, 0, list(range(len(targets))))}
    for level in range(2 * LEVELS):
        up = [max(0, DIGIT * (LEVELS - level)), DIGIT * (LEVELS - max(0, level - LEVELS))]
        down = DIGIT * (LEVELS - 1 - level % LEVELS)
        k = "k1" if level < LEVELS else "k2"
        parents = spark.createDataFrame(list(cells), "p1 long, p2 long")
        counted = (
            rows.select(F.expr(f"shiftright(k1, {up[0]})").alias("p1"), F.expr(f"shiftright(k2, {up[1]})").alias("p2"),
                        F.expr(f"shiftright({k}, {down}) & {(1 << DIGIT) - 1}").alias("digit"), "size")
            .join(F.broadcast(parents), ["p1", "p2"])  # one row for each open cell
            .groupBy("p1", "p2", "digit").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .orderBy("p1", "p2", "digit").collect()
        )
        below = {cell: list(at) for cell, at in cells.items()}
        finer: dict[tuple[int, int], tuple[int, int, list[int]]] = {}
        for p1, p2, digit, size, n in counted:
            start, count, waiting = below[p1, p2]
            edge = [((p1 if level < LEVELS else p2) << DIGIT) + digit + d << down for d in (0, 1)]
            edge = [(e, 0) if level < LEVELS else (p1, e) for e in edge]
            inside = [t for t in waiting if targets[t] <= start + size]
            last = level == 2 * LEVELS - 1
            for t in inside:
                gap = [targets[t] - start, start + size - targets[t]]
                near = gap.index(min(gap))
                if min(gap) <= tolerance or n == 1 or last:
                    cuts[t] = (*edge[near], count + n * near)
                else:
                    child = (p1 << DIGIT | digit, 0) if level < LEVELS else (p1, p2 << DIGIT | digit)
                    finer.setdefault(child, (start, count, []))[2].append(t)
            below[p1, p2] = [start + size, count + n, [t for t in waiting if t not in inside]]
        cells = finer
        if not cells:
            break
    return [cuts[t] for t in sorted(cuts)]


def even_shards(rows: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to ``rows``.

    ``rows`` has ``size`` and the keys of ``sort_keys``; it is read once for each
    round of counting, so pass a small or checkpointed table.  Shards differ by at
    most about ``tolerance`` of a shard's bytes, or by a single row where one row is
    larger.  Equal groups stay together unless balance needs them parted.  A null
    size counts as 0.  An empty table has empty shards.
    """
    rows = rows.withColumn("size", F.coalesce(F.col("size"), F.lit(0)))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    pieces = max(1, min(-(-n // (shards * PART_ROWS)), MAX_PARTS // shards))
    parts = shards * pieces
    cuts = find_cuts(rows, [total * k / parts for k in range(1, parts)], tolerance * total / shards / 2) if n else []
    edges = [(0, 0, 0), *cuts]
    spark = rows.sparkSession
    # For each leading digit of the first key: cuts before it, and those inside.
    tops = [a >> DIGIT * (LEVELS - 1) for a, _, _ in edges[1:]]
    lookup = [(top, bisect_right(tops, top - 1), [(a, b) for (a, b, _), t in zip(edges[1:], tops) if t == top])
              for top in range(1 << DIGIT)]
    cells = spark.createDataFrame(lookup, "top long, before int, inside array<struct<a: long, b: long>>")
    starts = spark.createDataFrame(
        [(p, p // pieces, at - edges[p // pieces * pieces][2]) for p, (_, _, at) in enumerate(edges)],
        "part int, shard int, start long")
    passed = F.size(F.filter("inside", lambda e: e <= F.struct(F.col("k1").alias("a"), F.col("k2").alias("b"))))
    local = F.row_number().over(Window.partitionBy("part").orderBy("k1", "k2"))
    return (
        rows.withColumn("top", F.shiftright("k1", DIGIT * (LEVELS - 1)))
        .join(F.broadcast(cells), "top")  # 4096 rows
        .withColumn("part", F.col("before") + passed)
        .join(F.broadcast(starts), "part")  # at most MAX_PARTS rows
        .withColumn("slot", F.col("start") + local - 1)
        .drop("top", "before", "inside", "part", "start", "k1", "k2")
    )
