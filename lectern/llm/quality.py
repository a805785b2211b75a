"""Quality filter: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of five bytes, counted on documents that
labels mark as good.  A gram's probability needs the counts of the gram, of its endings and of
their contexts; all of these have the same last byte but one, so the counts are stored in shards by
that byte.  The distinct grams of a slice of documents are joined with one shard after another, so
a task holds one shard, and no document leaves its task.

A document is rejected when it is more perplexing than nearly all trusted documents of its language
and of about its length.  Two models are counted, each on the trusted documents of one half, and score
the other half; so every trusted document is counted, and none is judged by a model that knows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.text import byte_grams, slices
from lectern.session import job_folder

ORDER = 5
SYMBOL = 9  # bits of a symbol: a byte, or a text's start or end
SHARD_ROWS = 1_000_000  # counts in a shard, about
SLICE_BYTES = 1 << 20
LEAST = 50  # trusted documents that a threshold of its own needs
HELD_IDS = 8_000_000  # ids that a task may hold, 64 MB


def _stored(folder: str) -> ds.Dataset:
    """The Parquet files in a folder that Spark wrote, for reading inside a task."""
    store, path = FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    return ds.dataset(path, format="parquet", filesystem=store)


def documents_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids`` (doc_id, a long and never null).

    Texts are hundreds of times larger than ids, so they stay where they are read, and every task looks
    their ids up.  Only ids too many for a task to hold are joined, which shuffles the texts once.
    """
    ids = ids.select("doc_id").distinct()
    if ids.count() > HELD_IDS:
        return docs.join(ids, "doc_id", "left_semi")
    folder = f"{job_folder(docs.sparkSession, 'quality')}/ids"
    ids.write.parquet(folder)

    @F.arrow_udf("boolean")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = np.sort(_stored(folder).to_table().column("doc_id").to_numpy())
        for batch in batches:
            asked = pc.fill_null(batch, 0).to_numpy()
            found = held[np.minimum(np.searchsorted(held, asked), len(held) - 1)] == asked if len(held) else np.zeros(len(asked), bool)
            yield pc.and_(pa.array(found), batch.is_valid())

    return docs.where(listed(F.col("doc_id").cast("long")))


def gram_counts(docs: DataFrame) -> DataFrame:
    """level, gram, n: how often each run of ``ORDER`` bytes occurs, and for shorter ones in how many ways it goes on to the left."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), lower=False):
                grams, n = np.unique(byte_grams(texts, ORDER)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(task, "gram long, n long")
    levels = [rows.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()]
    for level in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND((1 << SYMBOL * level) - 1)
        levels.append(levels[-1].groupBy(ending.alias("gram")).agg(F.count("*").alias("n")).checkpoint())
    return reduce(DataFrame.unionByName, [x.select(F.lit(ORDER - k).alias("level"), "gram", "n") for k, x in enumerate(levels)])


def distinct_grams(column: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The distinct grams of some texts, and for each part of these texts: which of them it has, which of those each of its grams is,
    and where each text starts.

    Only one part's grams are held at once; a text repeats most of them.
    """
    parts = []
    for texts in slices(column, lower=False):
        grams, starts = byte_grams(texts, ORDER)
        grams, place = np.unique(grams.view(np.int64), return_inverse=True)
        parts.append((grams, place.astype(np.int32), starts))
    known = np.unique(np.concatenate([grams for grams, _, _ in parts]))
    return known, [(np.searchsorted(known, grams), place, starts) for grams, place, starts in parts]


def _discounts(counted: dict[int, int]) -> np.ndarray:
    """Amounts taken off counts of 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    n = [counted.get(k, 0) + 1e-9 for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.95 * k) for k in (1, 2, 3))])


class _Level:
    """Discounted probabilities of one n-gram length; what the discounts free goes to the shorter one."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, off: np.ndarray) -> None:
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        context = grams >> SYMBOL
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(grams)])
        less = off[np.minimum(n, 3)]
        add = lambda x: np.add.reduceat(x, first) if len(first) else x[:0].astype(float)
        self.grams, self.left = np.append(grams, 1 << 62), np.append(n - less, 0)
        self.contexts, self.total = np.append(context[first], 1 << 62), np.append(add(n), 1)
        self.free = np.append(add(less) / add(n), 1.0)

    def probability(self, grams: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        at, gram = np.searchsorted(self.contexts, grams >> SYMBOL), np.searchsorted(self.grams, grams)
        known = self.contexts[at] == grams >> SYMBOL
        own = np.where(self.grams[gram] == grams, self.left[gram], 0) / self.total[at]
        return np.where(known, own + self.free[at] * shorter, shorter)


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, text_key, lang, n (bytes and the end) and perplexity of every row under a model of the ``trusted`` documents.

    ``text_key`` tells documents apart that share a doc_id.  Null and empty texts are their end alone.
    """
    folder = f"{job_folder(docs.sparkSession, 'quality')}/model"
    model = gram_counts(trusted)
    tally = {(r.level, r.n): r["count"] for r in model.where("n <= 4").groupBy("level", "n").count().collect()}  # four rows a level
    off = {level: _discounts({n: c for (own, n), c in tally.items() if own == level}) for level in range(2, ORDER + 1)}
    ones = np.full(1 << SYMBOL, 0.5)
    for one, n in model.where("level = 1").select("gram", "n").collect():  # a row for each symbol
        ones[one] += n
    ones /= ones[:257].sum()
    shards = min(257, model.count() // SHARD_ROWS + 1)
    middle = F.shiftright("gram", SYMBOL).bitwiseAND((1 << SYMBOL) - 1)
    model.where("level > 1").withColumn("shard", middle % shards).repartition("shard").write.partitionBy("shard").parquet(folder)
    stored = {r.shard for r in docs.sparkSession.read.parquet(folder).select("shard").distinct().collect()} if tally else set()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def levels(shard: int) -> list[_Level]:
            counts = _stored(f"{folder}/shard={shard}").to_table()
            level, gram, n = (counts.column(c).to_numpy() for c in ("level", "gram", "n"))
            return [_Level(gram[level == k], n[level == k], off[k]) for k in range(2, ORDER + 1)]

        for batch in batches:
            for texts in slices(batch.column(0), lower=False, limit=SLICE_BYTES):
                rows = batch.slice(texts.first, texts.last - texts.first)
                grams, parts = distinct_grams(rows.column(0))
                chance = ones[grams & (1 << SYMBOL) - 1]
                shard = (grams >> SYMBOL & (1 << SYMBOL) - 1) % shards
                for one in np.unique(shard):
                    if one in stored:
                        own = np.flatnonzero(shard == one)
                        for k, level in enumerate(levels(int(one)), 2):
                            chance[own] = level.probability(grams[own] & (1 << SYMBOL * k) - 1, chance[own])
                cost = -np.log(chance)
                loss = np.concatenate([np.add.reduceat(cost[known][place], starts[:-1]) for known, place, starts in parts])
                size = np.concatenate([np.diff(starts) for _, _, starts in parts])
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(size), pa.array(np.exp(loss / size))],
                                                 ["doc_id", "text_key", "lang", "n", "perplexity"])

    text = F.col("text").cast("string")
    rows = docs.select(text.alias("text"), F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    return rows.mapInArrow(task, "doc_id long, text_key long, lang string, n long, perplexity double")


def judge_quality(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.998, margin: float = 1.02, evidence: float = 40.0
) -> DataFrame:
    """doc_id, text_key, lang, perplexity, threshold and kept for every row of ``docs``.

    ``labels`` has doc_id and quality; documents with quality 1 are trusted.  The model of a document is
    fitted on all trusted ones of the other half.  The threshold is that quantile, times ``margin``, of the
    perplexity of all trusted documents of the same language and length (a class for each power of two).
    Where these are fewer than 50, it is the largest one of the language, or else of all; since that says little about texts of
    another length, a text then goes only if it costs ``evidence`` nats more than the threshold allows.
    Fewer than 100 trusted documents make one model that scores all.  A null language is one of
    its own.  Null and empty texts are kept, and without trusted documents all are.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    size = F.floor(F.log2("n")).alias("size")
    if good.count() < 2 * LEAST:
        scored = perplexities(docs, documents_of(docs, good))
    else:
        half = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(2))
        halves = [(docs.where(half == k), good.where(half == k)) for k in range(2)]
        scored = reduce(DataFrame.unionByName, [perplexities(own, documents_of(*other)) for (own, _), other in zip(halves, halves[::-1])])
    scored = scored.select("*", size).checkpoint()
    trusted = scored.join(good, "doc_id", "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("own")
    enough = trusted.groupBy("lang", "size").agg(limit, F.count("*").alias("held")).where(F.col("held") >= LEAST).drop("held")
    whole = trusted.groupBy("lang").agg(limit).unionByName(enough.select("lang", "own"))
    language = whole.groupBy("lang").agg(F.max("own").alias("language"))
    overall = whole.agg(F.max("own").alias("overall"))
    judged = (  # a row for each language and length, a row for each language, and one row
        scored.join(F.broadcast(enough), ["lang", "size"], "left").join(F.broadcast(language), "lang", "left").crossJoin(F.broadcast(overall)))
    threshold = F.coalesce("own", "language", "overall")
    excess = F.col("n") * (F.log("perplexity") - F.log(threshold))
    kept = F.coalesce((F.col("n") == 1) | (excess <= F.when(F.col("own").isNull(), evidence).otherwise(0)), F.lit(True))
    return judged.select("doc_id", "text_key", "lang", "perplexity", threshold.alias("threshold"), kept.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    rejected = judge_quality(docs, labels).where("not kept").select("doc_id", "text_key")
    same = docs["doc_id"].cast("long").eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == rejected["text_key"])
    return docs.join(rejected, same, "left_anti")
