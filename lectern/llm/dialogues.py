"""Multi-party dialogues rendered from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.maintain import assign_ids
from lectern.session import shared_root


def _long_dialogues(lines: DataFrame, long: DataFrame, system: str, part_turns: int, lead: int) -> DataFrame:
    """conv_id, part, lines and speakers of the dialogues in ``long``, parted by their turns' places."""
    turns = lines.join(long, "conv_id", "left_semi").distinct().select("conv_id", "line.turn", "line.who", "line.text")
    numbered = assign_ids(turns, ["conv_id", "turn", "who", "text"], start=0, id_col="at")
    whole = numbered.groupBy("conv_id").agg(
        F.min("at").alias("first"), F.floor((F.max("at") - F.min("at")) / part_turns).alias("last"),
        F.array_sort(F.collect_set(F.when(F.col("who") != system, F.col("who")))).alias("speakers"))
    at = F.col("at") - F.col("first")
    own = F.floor(at / part_turns)
    until = F.when((F.col("who") == system) & (own == 0), F.col("last")).when(
        at % part_turns >= part_turns - lead, F.least(own + 1, "last")).otherwise(own)
    placed = numbered.join(whole, "conv_id").select(
        "conv_id", "turn", "who", "text", "speakers", own.alias("own"), F.explode(F.sequence(own, until)).alias("part"))
    line = F.struct("turn", "who", "text", (F.col("part") == F.col("own")).alias("new"))
    return placed.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(line)).alias("lines"), F.first("speakers").alias("speakers"))


def rotate_perspectives(turns: DataFrame, system: str = "system", part_turns: int = 256, lead: int = 8) -> DataFrame:
    """One row for each participant of each dialogue: the dialogue with that speaker as the assistant.

    ``turns`` has conv_id, turn, role (who speaks) and text; other columns are
    ignored.  The result has conv_id, part, speaker, n_turns, text and
    loss_spans, the character ranges (start, stop exclusive) of the speaker's own
    words, on which a model is trained.  Other speakers become users named after
    their role; turns of ``system`` stay instructions and are nobody's view.

    Turns are ordered by turn, speaker and text; a null turn number comes first.
    Repeated rows count once.  A null role is the speaker "unknown", a null text is
    empty.  Rows without conv_id belong to no dialogue and are left out.  A dialogue
    of more than ``part_turns`` turns comes in parts of that many, and every participant has
    a view of each.  A later part opens with the turns of ``system`` from the first part and
    the last ``lead`` turns before it, so that its first ones have what they answer; these are
    neither counted in n_turns nor learned again.
    """
    line = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("who"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.lit(True).alias("new"),
    )
    shared_root(turns.sparkSession)
    lines = turns.where("conv_id is not null").select("conv_id", line.alias("line"))
    long = lines.groupBy("conv_id").count().where(F.col("count") > part_turns).select("conv_id").checkpoint()
    some = not long.isEmpty()
    short = lines.join(long, "conv_id", "left_anti") if some else lines
    speakers = F.array_sort(F.filter(F.array_distinct(F.transform("lines", lambda x: x.who)), lambda w: w != system))
    dialogues = short.groupBy("conv_id").agg(F.array_sort(F.collect_set("line")).alias("lines")).select(
        "conv_id", F.lit(0).cast("long").alias("part"), "lines", speakers.alias("speakers"))
    if some:
        dialogues = dialogues.unionByName(_long_dialogues(lines, long, system, part_turns, lead))
    views = dialogues.withColumn("speaker", F.explode("speakers"))

    def head(x: Column) -> Column:
        role = F.when(x.who == F.col("speaker"), "assistant").when(x.who == system, "system").otherwise(
            F.concat(F.lit("user name="), x.who))
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))

    tail = "<|im_end|>\n"
    pieces = F.transform("lines", lambda x: F.struct(
        F.concat(head(x), x.text, F.lit(tail)).alias("text"),
        F.length(head(x)).alias("skip"), F.length(x.text).alias("own"), (x.new & (x.who == F.col("speaker"))).alias("learn")))

    def step(done: Column, x: Column) -> Column:
        start = done.at + x.skip
        span = F.array(F.struct(start.alias("start"), (start + x.own).alias("stop")))
        return F.struct((start + x.own + len(tail)).alias("at"),
                        F.when(x.learn, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("spans"))
    return views.withColumn("pieces", pieces).select(
        "conv_id", "part", "speaker", F.size(F.filter("lines", lambda x: x.new)).alias("n_turns"),
        F.array_join(F.transform("pieces", lambda x: x.text), "").alias("text"),
        F.aggregate("pieces", nothing, step, lambda done: done.spans).alias("loss_spans"),
    )
