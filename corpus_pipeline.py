"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder): the documents that the stage before kept,
and the dataset folder with the tables ``labels`` and ``benchmark``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import find_overlaps
from lectern.llm.near_duplicates import near_duplicates
from lectern.llm.packing import pack_documents
from lectern.llm.quality import keep_good
from lectern.llm.toxicity import score_toxicity, train
from lectern.session import job_folder

TOXIC = 0.7


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that read unlike trusted text of their language."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, *train(docs, labels), name="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Documents are told apart by doc_id and text together, so where ids repeat every text is
    judged on its own; of rows that agree in both, one stays.
    """
    key = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    rows = docs.withColumn(key, F.xxhash64("doc_id", F.col("text").cast("string")))
    copies = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(key))
    left = rows.join(copies, key, "left_anti")
    repeated = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    once, again = (left.join(repeated, key, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(again.dropDuplicates([key])).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    clean = find_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), cut=True, name="_overlap")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicate),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder and read again."""
    out = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
