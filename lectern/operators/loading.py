"""Which rows a table takes when they are inserted one at a time, found with joins and groupings.

A row is refused when it breaks a rule of its own, names a parent row that was not loaded, or
repeats a unique key of a row loaded before it.  Parents are loaded first, so a table only needs
the finished tables it refers to.  Rows carry ``_ordem``: their place in the sequence, one value
for each distinct row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.exprs import as_date
from lectern.model import TABLES
from lectern.operators.integrity import ROW_FAMILIES, row_rules
from lectern.operators.sizing import settled
from lectern.session import shared_root

ORDER = "_ordem"
UNREAD = "_ilegiveis"  # columns whose text could not be read as their type

# Rules on two tables: the reference, the parent's column, the label, the row's column, and what breaks it.
LOOKUPS = {
    "avaliacoes": ("matricula_id", "curso_id", "curso_id:diverge", "curso_id", lambda value, own: value != own),
    "progresso_aulas": ("aula_id", "duracao_minutos", "tempo_assistido_minutos:excede", "tempo_assistido_minutos",
                        lambda value, own: value > own),
}


def in_id_order(rows: DataFrame) -> DataFrame:
    """Rows in ascending id order; of rows that share an id but differ, a hash decides which comes first."""
    return rows.withColumn(ORDER, F.struct(F.coalesce("id", F.lit(-1 << 63)).alias("id"), F.xxhash64(*rows.columns).alias("h")))


def with_broken_rules(rows: DataFrame, table: str, loaded: Mapping[str, DataFrame], as_of: dt.date | str = "2024-08-31") -> DataFrame:
    """``rows`` with ``regras``: the rules of their own that they break and the references to rows that were not loaded.

    The references are looked up by themselves first.  Only those at fault, usually few, are joined with the rows.
    A value that could not be read (``_ilegiveis``, optional) breaks its type's rule and no other.
    """
    spec = TABLES[table]
    unread = UNREAD in rows.columns
    absent = {f"{c}:nulo": c for c in spec.required} | {"concluida:data": "data_conclusao"}
    broken = []
    for label, failed in row_rules(spec, ROW_FAMILIES, as_date(as_of)):
        if unread and label in absent:
            failed = failed & ~F.array_contains(UNREAD, absent[label])
        broken.append(F.when(failed, F.lit(label)))
    reference, looked_up, label, value, breaks = LOOKUPS.get(table, (None,) * 5)
    for column, parent in spec.parents:
        absent_parent, own = F.col(f"_falta_{column}"), F.col("_do_pai")
        asked = rows.where(F.col(column).isNotNull()).groupBy(column)
        known = [F.col("id").alias(column), F.lit(False).alias("_falta")]
        if column == reference:
            parents = loaded[parent].select(*known, F.col(looked_up).alias("_do_pai"))
            found = asked.agg(F.min(value).alias("_a"), F.max(value).alias("_b")).join(parents, column, "left")
            fault = F.col("_falta").isNull() | breaks(F.col("_a"), own) | breaks(F.col("_b"), own)
            faults = found.where(fault).select(column, F.col("_falta").isNull().alias(f"_falta_{column}"), "_do_pai")
        else:
            faults = asked.agg(F.lit(True).alias(f"_falta_{column}")).join(loaded[parent].select(*known), column, "left_anti")
        rows = rows.join(settled(faults), column, "left")
        broken.append(F.when(absent_parent, F.lit(f"{column}:fk")))
        if column == reference:
            broken.append(F.when(breaks(F.col(value), own), F.lit(label)))
    labels = F.array_compact(F.array(*broken))
    if unread:
        labels = F.concat(labels, F.transform(UNREAD, lambda c: F.concat(c, F.lit(":tipo"))))
    return rows.select(ORDER, *spec.columns, F.array_sort(F.array_distinct(labels)).alias("regras"))


def contest_keys(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows that share no key with another, the other rows once each, and (_ordem, id, regras) of those that come too late.

    Late rows repeat the id or a unique key of an earlier loaded row.  A count for each key finds the
    values that occur more than once; only rows with such a value are looked at closely.  Of these, whoever comes first
    for all its keys is loaded and keeps out the others with the same key; that frees keys of rows
    kept out, so it is repeated until every row is decided.  With one key in play, one round is enough.
    """
    spec = TABLES[table]
    keys = {"id:unico": F.col("id"), **{"+".join(k) + ":unico": F.struct(*k) for k in spec.unique_keys},
            **{f"{k}:unico": F.lower(k) for k in spec.emails}}
    names = [f"_chave{i}" for i in range(len(keys))]
    shared_root(rows.sparkSession)
    marked, disputed = rows, F.lit(False)
    for n, key in zip(names, keys.values()):
        short = (key if n == names[0] else F.xxhash64(key)).alias(f"_h{n}")  # equal hashes of different keys only cost a closer look
        repeated = rows.select(short).groupBy(f"_h{n}").count().where("count > 1").select(f"_h{n}", F.lit(True).alias(f"_varios{n}"))
        marked = marked.withColumn(f"_h{n}", short).join(settled(repeated), f"_h{n}", "left")
        disputed = disputed | F.col(f"_varios{n}").isNotNull()
    single = marked.where(~disputed).select(*spec.columns)
    several = marked.where(disputed).select(ORDER, *spec.columns).distinct().checkpoint()
    contested = several.select(ORDER, *[k.alias(n) for k, n in zip(keys.values(), names)])
    undecided, loaded = contested, contested.limit(0)
    while not undecided.isEmpty():
        first = undecided
        for n in names:
            first = first.join(undecided.groupBy(n).agg(F.min(ORDER).alias("_primeira")), n).where(F.col(ORDER) == F.col("_primeira")).drop("_primeira")
        first = first.select(*contested.columns).checkpoint()
        loaded = loaded.unionByName(first)
        for n in names:
            undecided = undecided.join(first.select(n), n, "left_anti")
        undecided = undecided.select(*contested.columns).checkpoint()
    late = [
        contested.join(loaded.select(n, F.col(ORDER).alias("_carregada")), n).where(F.col("_carregada") < F.col(ORDER)).select(ORDER, F.lit(label).alias("regra"))
        for n, label in zip(names, keys)
    ]
    labels = reduce(DataFrame.unionByName, late).groupBy(ORDER).agg(F.array_sort(F.collect_set("regra")).alias("regras"))
    return single, several, labels.join(contested.select(ORDER, F.col("_chave0").alias("id")), ORDER).select(ORDER, "id", "regras")
