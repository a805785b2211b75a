"""Structured Streaming jobs over the platform's tables.

Each job reads new files of one table from a folder as a stream (declared
schema, ``maxFilesPerTrigger`` batches), keeps its running state in Spark's
state store under the checkpoint folder, and writes every micro-batch's
updated rows to a keyed log (:mod:`lectern.streaming.keyed_log`) through
``foreachBatch``.  The checkpoint records which files each batch read, so a
restart after a stop resumes exactly where it left off; a replayed batch
rewrites identical rows, which the log merges away.

Repeated rows are dropped with a streaming ``dropDuplicates`` on the row id,
so a copy counts once even when it arrives in a later batch.  There is no
watermark: nothing is dropped for arriving late, and the de-duplication
state holds one entry per distinct id, spread over the state store's
partitions.  Sessions from ``build_session`` keep it in the RocksDB state
store, off the JVM heap.

The ``*_result`` functions read the current result, joining the running
values with the static tables where a report needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.functions.exprs import is_revenue, month_text, ratio2
from lectern.model import ENROLLMENT_COLUMNS, schema_of
from lectern.operators import facts
from lectern.operators.changes import STATE_COLUMNS, latest_versions, versioned
from lectern.sources.tables import Tables
from lectern.streaming.keyed_log import append_batch, latest_by_batch, read_log


def read_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New files of ``table`` under ``source`` as a stream, with the table's declared schema."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _start(updates: DataFrame, out: str, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_batch(batch, out, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- enrollment upserts


def _upsert_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versions = latest_versions(versioned(batch.sparkSession.createDataFrame([], schema_of("matriculas")), batch))
        append_batch(versions.where(F.col("_fonte") == 1).drop("_fonte"), out, batch_id)

    return write


def start_enrollment_changes(
    spark: SparkSession, feed: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Upsert the change feed, read as a stream in arrival order, into the enrollment log.

    Each batch keeps, per enrollment, its latest change of the batch with
    that change's version (alterado_em, change id); the current table keeps
    the highest version per enrollment over all batches, so a late change
    never overrides a newer one already applied.
    """
    stream = read_stream(spark, "mudancas_matricula", feed, max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_upsert_batch(out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


UPSERT_LOG_SCHEMA = "id bigint, alterado_em timestamp, _mudanca_id bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schema_of("matriculas").fields if f.name != "id"
)


def _applied(spark: SparkSession, sinks: tuple[str, ...]) -> DataFrame:
    logs = [read_log(spark, s, UPSERT_LOG_SCHEMA).drop("lote") for s in sinks]
    log = logs[0]
    for other in logs[1:]:
        log = log.unionByName(other)
    return log.select("id", F.lit(1).alias("_fonte"), "alterado_em", "_mudanca_id", *STATE_COLUMNS)


def enrollment_changes_result(spark: SparkSession, matriculas: DataFrame, *sinks: str) -> DataFrame:
    """The enrollment table now: the starting table with every upsert in the given sinks."""
    base = versioned(matriculas, spark.createDataFrame([], schema_of("mudancas_matricula")))
    return latest_versions(base.unionByName(_applied(spark, sinks))).select(*ENROLLMENT_COLUMNS)


def compact_enrollment_changes(spark: SparkSession, sinks: tuple[str, ...], out: str) -> str:
    """Merge upsert logs into one row per enrollment, version kept, written as batch 0 of ``out``.

    Restart the stream with a new sink folder (same checkpoint) and read
    results from ``out`` plus that folder.  Because the version is kept, a
    change that arrives after compaction still loses to a newer compacted
    state.
    """
    merged = latest_versions(_applied(spark, sinks)).drop("_fonte")
    append_batch(merged, out, 0)
    return out


# ---------------------------------------------------------------- running aggregates


def start_progress_completion(
    spark: SparkSession, progress: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running count of distinct completed progress ids per enrollment."""
    counts = (
        read_stream(spark, "progresso_aulas", progress, max_files_per_trigger)
        .where(F.col("concluida"))
        .dropDuplicates(["id"])
        .groupBy("matricula_id")
        .agg(F.count("*").alias("concluidas"))
    )
    return _start(counts, out, checkpoint, "update", available_now)


def progress_completion_result(spark: SparkSession, db: Tables, out: str) -> DataFrame:
    """Per enrollment whose course has lessons: completed, lessons and percentage."""
    running = latest_by_batch(read_log(spark, out, "matricula_id bigint, concluidas bigint"), ["matricula_id"])
    return (
        facts.enrollments(db, "curso_id")
        .select(F.col("id").alias("matricula_id"), "curso_id")
        .join(facts.lessons_per_course(db), "curso_id")
        .join(running, "matricula_id", "left")
        .select(
            "matricula_id",
            F.coalesce("concluidas", F.lit(0)).cast("long").alias("concluidas"),
            F.col("aulas").cast("long").alias("total_aulas"),
            ratio2(F.coalesce("concluidas", F.lit(0)) * 100, "aulas").alias("perc_conclusao"),
        )
    )


def start_enrollments_by_month(
    spark: SparkSession, enrollments: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running count of distinct enrollment ids per enrollment month."""
    counts = (
        read_stream(spark, "matriculas", enrollments, max_files_per_trigger)
        .dropDuplicates(["id"])
        .groupBy(month_text("data_matricula").alias("mes"))
        .agg(F.count("*").alias("qtd"))
    )
    return _start(counts, out, checkpoint, "update", available_now)


def enrollments_by_month_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_batch(read_log(spark, out, "mes string, qtd bigint"), ["mes"]).select(
        "mes", F.col("qtd").cast("long")
    )


def start_review_ratings(
    spark: SparkSession, reviews: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running review count and rating sum per curso_id value."""
    stats = (
        read_stream(spark, "avaliacoes", reviews, max_files_per_trigger)
        .dropDuplicates(["id"])
        .groupBy("curso_id")
        .agg(F.count("*").alias("qtd"), F.sum(F.col("nota").cast("long")).alias("soma"))
    )
    return _start(stats, out, checkpoint, "update", available_now)


def review_ratings_result(spark: SparkSession, out: str) -> DataFrame:
    running = latest_by_batch(read_log(spark, out, "curso_id bigint, qtd bigint, soma bigint"), ["curso_id"])
    return running.select("curso_id", F.col("qtd").cast("long"), ratio2("soma", "qtd").alias("media"))


def start_revenue_by_category(
    spark: SparkSession,
    enrollments: str,
    db: Tables,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running revenue per category name; courses and categories are static tables.

    Enrollments are joined to their course's category name as they arrive
    (a stream-static join), then summed per name.
    """
    category_of = db.cursos.select(F.col("id").alias("curso_id"), "categoria_id").join(
        db.categorias.select(F.col("id").alias("categoria_id"), F.col("nome").alias("categoria")), "categoria_id"
    ).select("curso_id", "categoria")
    sums = (
        read_stream(spark, "matriculas", enrollments, max_files_per_trigger)
        .where(is_revenue())
        .dropDuplicates(["id"])
        .join(category_of, "curso_id")
        .groupBy("categoria")
        .agg(F.sum("valor_pago").alias("faturamento"))
    )
    return _start(sums, out, checkpoint, "update", available_now)


def revenue_by_category_result(spark: SparkSession, out: str) -> DataFrame:
    running = latest_by_batch(read_log(spark, out, "categoria string, faturamento decimal(20,2)"), ["categoria"])
    return running.select("categoria", F.col("faturamento").cast("decimal(20,2)"))
