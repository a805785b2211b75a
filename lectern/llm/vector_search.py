"""Approximate nearest neighbours with an inverted multi-index.

Every vector is cut into two halves, and each half is quantised to the nearest
of some codewords of its own; the pair of codewords names one list.  A query visits
the lists in order of the summed distance from its two halves, taken from a heap,
until the visited lists hold the wanted share of all vectors.  Visited vectors are
ranked again by their true Euclidean distance in double precision.

Codewords grow in number with the table.  How large a share a query must visit depends
on the vectors: little where they form clusters, much where they lie at random.  It is
measured, by comparing some vectors of a sample with all others.  Only the codewords and
this share are fitted on the sample (about ``sample`` vectors); every vector is indexed.
Lists travel in blocks that share a first codeword; large
blocks are divided, so one common vector or codeword cannot fill a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import shared_root

BLOCK = 4000  # vectors in a divided block, and queries that meet it at once
TRIALS = 400  # vectors of the sample that are searched to measure the share to visit


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (array of doubles) without null, zero or broken vectors."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = pc.list_flatten(column)
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1)[None] - 2 * points @ centres.T


def _codewords(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means; fewer when there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:count]].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        size = np.bincount(nearest, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def visited_lists(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Lists (i, j) by growing ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    first, second = first[a].tolist(), second[b].tolist()
    sizes = sizes[np.ix_(a, b)].tolist()
    heap, visited, held = [(first[0] + second[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        visited.append((int(a[i]), int(b[j])))
        held += sizes[i][j]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return visited


def needed_share(points: np.ndarray, first: np.ndarray, second: np.ndarray, k: int, recall: float) -> float:
    """Share of all vectors that a search must visit to meet ``recall`` of the true ``k`` nearest.

    ``first`` and ``second`` hold the distances of the distinct ``points`` from the codewords
    of each half.  Neighbours within a sample are farther away than those in the whole
    table, and so are their lists: the share errs towards visiting more.
    """
    if len(points) <= k + 1:
        return 1.0
    i, j = first.argmin(1), second.argmin(1)
    sizes = np.zeros((first.shape[1], second.shape[1]))
    np.add.at(sizes, (i, j), 1)
    tried = np.random.default_rng(5).permutation(len(points))[:TRIALS]
    distance = _squared(points[tried], points)
    distance[np.arange(len(tried)), tried] = np.inf
    shares = []
    for row, nearest in zip(tried, np.argpartition(distance, k, axis=1)[:, :k]):
        far = first[row][:, None] + second[row]
        order = np.argsort(far, axis=None)
        place = np.searchsorted(far.ravel()[order], far[i[nearest], j[nearest]])
        shares.append(np.cumsum(sizes.ravel()[order])[place] / len(points))
    return float(np.quantile(shares, recall))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.96, centroids: int | None = None, sample: int = 20_000
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest vectors found for each query, itself left out.

    ``vectors`` has vec_id and embedding; other columns are ignored, ``is_query``
    picks queries by vec_id.  Ties go to the smaller vec_id; fewer rows come back
    when there are fewer candidates.  Vectors that are null, zero, hold null or
    non-finite components, or differ in length from most, take no part.  Of equal
    vectors only the k + 1 smallest ids can ever be answers, so only those are
    kept as candidates.  A row that repeats another's vec_id counts once.

    ``recall`` is the part of the true neighbours to find; ``centroids`` sets the number of
    codewords of each half, which otherwise follows the size of the table.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    usable = usable_vectors(vectors).checkpoint()
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    length, total = lengths
    usable = usable.where(F.size("embedding") == length).dropDuplicates(["vec_id"])
    order = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1).drop("copy")
    queries = usable.where(is_query)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, sample / total) * (1 << 20)
    fitted = usable.where(part).select("embedding").limit(2 * sample).toArrow()
    if not fitted.num_rows:
        fitted = usable.select("embedding").limit(sample).toArrow()
    points, half = _matrix(fitted.column(0)), max(1, length // 2)
    centroids = centroids or max(16, round(3.2 * total ** 0.25))
    words = [_codewords(points[:, :half], centroids), _codewords(points[:, half:] if length > 1 else points, centroids)]

    def near(m: np.ndarray) -> list[np.ndarray]:
        return [_squared(m[:, :half], words[0]), _squared(m[:, half:] if length > 1 else m, words[1])]

    points = np.unique(points, axis=0)
    share = needed_share(points, *near(points), k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (d.argmin(1).astype(np.int32) for d in near(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)],
                                                 ["vec_id", "embedding", "i", "j"])

    index = candidates.mapInArrow(assign, "vec_id long, embedding array<double>, i int, j int").checkpoint()
    sizes = np.zeros((len(words[0]), len(words[1])), dtype=np.int64)
    for i, j, n in index.groupBy("i", "j").count().collect():  # one row for each list
        sizes[i, j] = n
    pieces = (sizes.sum(1) // BLOCK + 1).tolist()
    wanted = max(share * sizes.sum(), k + 1)  # the query itself is one

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, m = batch.column(0).to_numpy(), _matrix(batch.column(1)) if batch.num_rows else None
            for row in range(batch.num_rows):
                first, second = near(m[row:row + 1])
                lists: dict[int, list[int]] = {}
                for i, j in visited_lists(first[0], second[0], sizes, wanted):
                    if sizes[i, j]:
                        lists.setdefault(i, []).append(j)
                out = [(i, piece, js) for i, js in lists.items() for piece in range(pieces[i])]
                if out:
                    i, piece, js = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(out), ids[row])), batch.column(1).slice(row, 1).take(pa.array([0] * len(out))),
                         pa.array(i, pa.int32()), pa.array(piece, pa.int32()), pa.array(js, pa.list_(pa.int32()))],
                        ["query_id", "embedding", "i", "piece", "lists"])

    def rank(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            ids, m, j = block.column("vec_id").to_numpy(), _matrix(block.column("embedding")), block.column("j").to_numpy()
            lists, queries = asked.column("lists").to_pylist(), _matrix(asked.column("embedding"))
            for row, query in enumerate(asked.column("query_id").to_pylist()):
                rows = np.flatnonzero(np.isin(j, lists[row]) & (ids != query))
                score = np.sqrt(((m[rows] - queries[row]) ** 2).sum(1))
                best = np.lexsort((ids[rows], score))[:k]
                found.append((np.full(len(best), query), ids[rows[best]], score[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    turns = queries.count() // BLOCK + 1
    asked = queries.repartition(spark.sparkContext.defaultParallelism, "vec_id").mapInArrow(
        visit, "query_id long, embedding array<double>, i int, piece int, lists array<int>"
    ).withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)))
    pieces_of = F.element_at(F.array(*map(F.lit, pieces)), F.col("i") + 1)
    blocks = index.withColumn("piece", F.pmod(F.xxhash64("vec_id"), pieces_of).cast("int")).withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
    key = ["i", "piece", "turn"]
    found = blocks.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(rank, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
