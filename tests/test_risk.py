"""Cancellation risk on enrollments that the model was not fitted on."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lectern.model import COURSE_TABLES
from lectern.operators.risk import early_signs, score_risk
from lectern.plans import upkeep
from lectern.sources.tables import Tables, read_table, table_path


def test_risk_beats_the_plain_share_and_reads_nothing_later(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    risk = {r.id: r.risco for r in upkeep.cancellation_risk(spark, root, scratch).collect()}
    rows = {r.id: r for r in read_table(spark, root, "matriculas").collect()}
    assert risk.keys() == rows.keys() and all(0 <= p <= 1 for p in risk.values())
    ended = [r for r in rows.values() if r.status in ("cancelada", "concluida")]
    old, new = ([r for r in ended if (r.data_matricula.year < 2024) == before] for before in (True, False))
    share = sum(r.status == "cancelada" for r in old) / len(old)
    loss = lambda chance: -sum(math.log(chance(r) if r.status == "cancelada" else 1 - chance(r)) for r in new) / len(new)
    assert loss(lambda r: risk[r.id]) <= 0.8 * loss(lambda r: share)
    report = spark.read.parquet(table_path(scratch, "avaliacao")).first()
    assert report.matriculas == len(new) and abs(report.perda - loss(lambda r: risk[r.id])) < 1e-9

    # Later progress, the outcome and repeated rows make no difference to the saved model's scores.
    db = Tables({t: read_table(spark, root, t) for t in COURSE_TABLES})
    late = db.progresso_aulas.where("data_conclusao is not null").withColumns({
        "id": F.col("id") + 10**9, "data_conclusao": F.col("data_conclusao") + F.expr("interval 3 years")})
    changed = db.replace(matriculas=db.matriculas.withColumns({"status": F.lit("ativa"), "data_conclusao": F.lit(None).cast("date")}),
                         progresso_aulas=db.progresso_aulas.union(late).union(db.progresso_aulas))
    again = score_risk(early_signs(changed), PipelineModel.load(f"{scratch}/modelo")).collect()
    assert {r.id: r.risco for r in again} == risk


def test_risk_after_rows_were_observed_in_the_session(spark, data_dir, scratch):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    root = f"{data_dir}/sf0.001"
    assert upkeep.cancellation_risk(spark, root, scratch).count() == read_table(spark, root, "matriculas").distinct().count()


def test_no_enrollments_have_no_risk(spark, data_dir, scratch):
    for table in COURSE_TABLES:
        read_table(spark, f"{data_dir}/sf0.001", table).limit(0).write.parquet(table_path(f"{scratch}/in", table))
    assert upkeep.cancellation_risk(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
