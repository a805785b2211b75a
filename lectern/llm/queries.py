"""The operators over a dataset folder, each on a whole table with production settings.

Every function takes (spark, folder), where the folder holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import find_overlaps
from lectern.llm.dialogues import rotate_perspectives
from lectern.llm.licenses import PHRASES, find_licenses
from lectern.llm.near_duplicates import near_duplicates
from lectern.llm.packing import pack_documents
from lectern.llm.ppm import score_texts
from lectern.llm.quality import judge_quality
from lectern.llm.sharding import even_shards, sort_keys
from lectern.llm.token_alignment import align_tokenizers
from lectern.llm.toxicity import score_held_out
from lectern.llm.vector_search import nearest_neighbours
from lectern.llm.warc import archive_folder, read_archives, write_archives
from lectern.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from lectern.session import shared_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough to keep."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels")).drop("text_key")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a byte-context model; a seventh is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(_table(spark, folder, "documents"), ~held_out).withColumn("held_out", ~F.col("learned")).drop("learned")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items, and of which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_overlaps(docs, _table(spark, folder, "benchmark")).select("doc_id", "overlap.*")
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes, equal texts together."""
    shared_root(spark)
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text.alias("text"))
    rows = docs.select("doc_id", "size", "text_crc32", *sort_keys("text", "doc_id")).checkpoint()
    return even_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 % of their three-word shingles; one of each component is kept."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, threshold=0.85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back; repeated payloads become revisits."""
    files = write_archives(_table(spark, folder, "pages"), archive_folder(spark))
    return read_archives(spark, files, with_payload=False).drop("url")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(_table(spark, folder, "documents"), ranks, with_tokens=False)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = score_held_out(docs, _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight whitened coordinates of every vector, whose entries are first put on a grid of whole numbers."""
    grid = F.transform("vector", lambda c: (F.floor(c * 1024) + 100_000).cast("double"))
    vectors = usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumn("vector", grid)
    fitted = fit_whitening(vectors, keep=8)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    off = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: x * fitted.n - s)
    deviation = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    rows = vectors.select("id", deviation.alias("deviation")).join(whiten(vectors, fitted), "id")
    return rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and a piece tokenizer agree on every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return align_tokenizers(_table(spark, folder, "documents"), *files, with_groups=False)[0]


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document; those of plain phrases are also reported on their own."""
    docs = find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    base = F.filter("found", lambda x: x.notice < len(PHRASES))
    starts = F.transform(base, lambda x: x.word)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x.label))), ",")
    return docs.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.share)), F.lit(0.0)).alias("score"))
