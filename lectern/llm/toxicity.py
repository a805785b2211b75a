"""Toxicity scores learned by weak supervision.

Insults are named by lexicons and patterns, each a voter that speaks up or stays
silent on a document.  The lexicons are word stems that labelled toxic documents
use far more often than others of their language.  A generative label model
then estimates how often each voter, annotators included, speaks on toxic and on
clean documents, and how far voters repeat each other; that gives every document of
the sample a probability of being toxic.  A linear classifier trained on those
probabilities scores all documents by their stems and patterns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.text import ALPHANUMERIC, find_words, hash_words, slices
from lectern.session import shared_root

STEMS = (4, 5, 6, 8)  # bytes of a word's start that count as its stem
LEAST = 3  # toxic documents that must have a stem
LEXICONS = 24
TERMS = 480  # stems in all lexicons together, or more when there are many languages
OWN_TERMS = 120  # stems that each language may have at least
AMOUNTS = np.array([1, 2, 4])  # of known stems in a text

# General English insults, a lexicon of its own.
INSULTS = ["clown", "disgusting", "idiot", "idiots", "loser", "losers", "moron", "morons", "pathetic", "scum", "stupid", "trash", "worthless"]


def _stems(texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of each stem, and the stems' hashes; words count whole and by their starts."""
    words, starts = find_words(texts, ALPHANUMERIC, STEMS)
    doc = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    size = words.end - words.begin
    long = [size > k for k in STEMS]
    return np.concatenate([doc, *(doc[x] for x in long)]), np.concatenate(
        [words.hashes, *(h[x] ^ np.uint64(k) for h, x, k in zip(starts, long, STEMS))])


def _patterns(texts) -> np.ndarray:
    """For each text: shouting, marks of exclamation, masked letters."""
    data, starts = texts.data, texts.starts
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[starts])
    size = np.maximum(np.diff(starts), 1)
    upper = count((data >= 65) & (data <= 90))
    masked = np.zeros(len(data), dtype=bool)
    masked[1:-1] = (data[1:-1] == 42) & (data[:-2] >= 65) & (data[2:] >= 65)
    return np.stack([upper / size > 0.3, count(data == 33) / size > 0.01, count(masked) > 0], axis=1)


def stem_counts(docs: DataFrame) -> DataFrame:
    """stem, lang, toxic, clean: how many documents of each language and label (toxic 0 or 1) hold each stem."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            names = batch.column(2).dictionary_encode()
            lang = names.indices.to_numpy()
            for texts in slices(batch.column(0)):
                doc, stem = _stems(texts)
                order = np.lexsort((doc, lang[texts.first + doc], stem))
                doc, stem = doc[order], stem[order]
                new = np.concatenate([[True], (stem[1:] != stem[:-1]) | (doc[1:] != doc[:-1])])[:len(stem)]
                doc, stem = doc[new], stem[new]
                own = lang[texts.first + doc]
                first = np.flatnonzero(np.concatenate([[True], (stem[1:] != stem[:-1]) | (own[1:] != own[:-1])])[:len(stem)])
                if len(first):
                    bad = toxic[texts.first + doc].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stem[first].view(np.int64)), names.dictionary.take(pa.array(own[first])),
                         pa.array(np.add.reduceat(bad, first)), pa.array(np.add.reduceat(1 - bad, first))],
                        ["stem", "lang", "toxic", "clean"])

    rows = docs.select(F.col("text").cast("string"), F.col("toxic").cast("int"), "lang").mapInArrow(
        task, "stem long, lang string, toxic long, clean long")
    return rows.groupBy("stem", "lang").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


class Features:
    """Which known stems, how many of them, and which patterns each text shows, as a matrix of 0 and 1."""

    def __init__(self, stems: np.ndarray) -> None:
        self.stems = np.append(stems, ~np.uint64(0))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[stems & np.uint64(0xFFFF)] = True

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        for cased in slices(column, lower=False):
            low = next(slices(column.slice(cased.first, cased.last - cased.first), limit=1 << 62))
            doc, stem = _stems(low)
            some = self.maybe[stem & np.uint64(0xFFFF)]
            doc, stem = doc[some], stem[some]
            at = np.searchsorted(self.stems, stem)
            known = self.stems[at] == stem
            shown = np.zeros((cased.last - cased.first, len(self.stems) - 1), dtype=np.float32)
            shown[doc[known], at[known]] = 1
            total = shown.sum(1)[:, None]
            yield np.hstack([shown, total >= AMOUNTS, _patterns(cased)]).astype(np.float32)


def label_model(votes: np.ndarray, marked: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from which voters speak on it.

    Alternates between the documents' probabilities and the rates at which each voter
    speaks on toxic and on clean ones.  A silent voter abstains; only silence of all
    counts, as a voter of its own.  A voter's evidence is divided by how many voters it
    agrees with beyond what the classes explain.  Annotators, who ``marked`` documents
    as toxic or not, vote too, and may err like any other.
    """
    n, share = votes.shape[1], np.clip(marked.mean(), 0.001, 0.999)
    votes = np.column_stack([votes, ~votes.any(1), marked, ~marked]).astype(float)
    toxic, weight = np.where(marked, 0.9, 0.02), np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = [(votes.T @ p + 0.01) / (p.sum() + 1) for p in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = rest.std(0) + 1e-6
        together = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)[:n, :n]
        np.fill_diagonal(together, 1)
        weight[:n] = 1 / np.where(together > 0.2, together, 0).sum(1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(rates[0] / rates[1]))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def linear_classifier(features: np.ndarray, target: np.ndarray, penalty: float = 0.005, rounds: int = 1000) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on probabilities; ``features`` are 0 or 1.

    Equal rows of features are taken together, with their mean probability.
    """
    n = len(features)
    _, first, group, count = np.unique(np.packbits(features > 0, axis=1), axis=0, return_index=True, return_inverse=True, return_counts=True)
    target = np.bincount(group.ravel(), target) / count
    x = np.hstack([features[first], np.ones((len(first), 1))]).astype(float)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    scale = 4 / max(1.0, float(count @ (x ** 2).sum(1)) / n)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target
        slope = x.T @ (error * count) / n
        slope[:-1] += penalty * weights[:-1] / np.sqrt(n)
        speed = 0.9 * speed - scale * slope
        weights += speed
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, terms: int = TERMS, own_terms: int = OWN_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Stems and weights of the classifier, from about ``sample`` labelled documents.

    The classifier reads the most telling stems: at most ``terms``, or ``own_terms`` for each
    language where that is more.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored).  Without any toxic
    or clean label, only the general lexicon is used.  Stems are chosen within each
    language, ``lang`` of ``docs`` if it is there, so that small ones have theirs too.
    """
    shared_root(docs.sparkSession)
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    rate = min(1.0, sample / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long"), "text", lang.alias("lang")).join(marked, "doc_id").select(
        "text", "toxic", "lang").checkpoint()
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    general = np.unique(hash_words(INSULTS, ALPHANUMERIC))
    sizes = rows.groupBy("lang").agg(F.sum("toxic").alias("all_toxic"), F.sum(1 - F.col("toxic")).alias("all_clean"))
    lean = F.log((F.col("toxic") + 0.1) / (F.col("all_toxic") + 1)) - F.log((F.col("clean") + 0.1) / (F.col("all_clean") + 1))
    typical = stem_counts(rows).join(F.broadcast(sizes), "lang").where(  # a row for each language
        (F.col("toxic") >= LEAST) & (lean > 3)).withColumn("lean", lean * F.sqrt("toxic"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lean"), "stem"))
    best = typical.withColumn("place", place).groupBy("stem").agg(F.min("place").alias("place"), F.max("lean").alias("lean")).orderBy(
        "place", F.desc("lean"), "stem").limit(max(terms, own_terms * sizes.count()))
    mined = np.array([r.stem for r in best.collect()], dtype=np.int64).view(np.uint64)
    stems = np.unique(np.concatenate([mined, general]))
    place = np.searchsorted(stems, mined)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(stems)
        for batch in batches:
            done = 0
            for shown in features(batch.column(0)):
                packed = pa.array([np.packbits(x.astype(bool)).tobytes() for x in shown], pa.binary())
                yield pa.RecordBatch.from_arrays([packed, batch.column(1).slice(done, len(shown))], ["shown", "toxic"])
                done += len(shown)

    width = len(stems) + len(AMOUNTS) + 3
    table = rows.select(F.col("text").cast("string"), "toxic").mapInArrow(task, "shown binary, toxic int").toArrow()
    shown, marked = table.column("shown").to_pylist(), table.column("toxic").to_numpy() == 1
    if not toxic or not clean:
        return stems, np.concatenate([np.full(len(stems), 4.0), np.zeros(len(AMOUNTS) + 3), [-4.0]])
    shown = np.unpackbits(np.frombuffer(b"".join(shown), np.uint8).reshape(len(shown), -1), axis=1)[:, :width].astype(np.float32)
    lexicons = [shown[:, place[k::LEXICONS]].any(1) for k in range(min(LEXICONS, len(place)))]
    votes = np.stack([*lexicons, shown[:, np.searchsorted(stems, general)].any(1), *shown[:, -3:].T], axis=1).astype(bool)
    return stems, linear_classifier(shown, label_model(votes, marked))


def score_toxicity(docs: DataFrame, stems: np.ndarray, weights: np.ndarray, name: str = "toxicity") -> DataFrame:
    """Add the column ``name``, a score from 0 to 1, to ``docs``; an earlier one is replaced.

    The score reads nothing but ``text``, whole; a null or empty text has the score of
    a text without any known stem.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(stems)
        for batch in batches:
            if batch.num_rows:
                score = np.concatenate([x @ weights[:-1] for x in features(batch.column("text"))]) + weights[-1]
                score = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])

    docs = docs.drop(name).withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(task, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def score_held_out(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with their toxicity, learned only from labels whose doc_id ``learn`` picks."""
    return score_toxicity(docs, *train(docs, labels.where(learn)))
