"""Licence notices in texts, found through their rarest words.

Every notice has a key phrase that must stand in the text word for word.  An index holds, for the
phrase's rarest words, their positions in it.  A text's occurrences of such a word each propose a
place where the phrase would begin; only places that the words of a phrase agree on are compared with
it.  How rare a word is is counted over all texts.  Everything is done with Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Notice(NamedTuple):
    """A label, the notice's words in lower case, and the key phrase among them."""

    label: str
    text: str
    key: str


# Phrases that by themselves mark a text as licensed.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

# Opening words of common licence notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("public-domain", "free and unencumbered software released into the public domain", "released into the public domain"),
)


def text_words(text: str | Column) -> Column:
    """Words of letters and digits, A-Z in lower case; a null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(WORD), 0)


def word_rarity(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many texts each of the given ``words`` occurs."""
    own = F.filter(text_words("text"), lambda w: w.isin(*sorted(words)))
    counted = docs.select(F.explode(F.array_distinct(own)).alias("word")).groupBy("word").count()
    return dict.fromkeys(words, 0) | {r.word: r["count"] for r in counted.collect()}  # a row for each given word


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, anchors: int = 2, name: str = "licenses") -> DataFrame:
    """``docs`` with the column ``name``: n_words and, for every place of a key phrase, ``found``.

    A place has the notice's number in ``notices``, its label, ``word`` (where the key phrase starts,
    counted from 0) and ``share``, the part of the notice's words that stand where they should around
    it.  ``anchors`` is how many of a phrase's rarest words must agree before it is compared.  Rows
    that repeat and texts that are null or empty are judged each on their own; other columns stay.
    """
    phrases = [n.key.split() for n in notices]
    seen = word_rarity(docs, {w for phrase in phrases for w in phrase})
    rarest = [sorted(range(len(p)), key=lambda k, p=p: (seen[p[k]], k))[:anchors] for p in phrases]
    index = sorted({p[k] for p, ks in zip(phrases, rarest) for k in ks})
    spare = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    words, places = F.col(spare), F.col(f"{spare}places")
    found = [_places(n, i, phrase, ks, words, places) for i, (n, phrase, ks) in enumerate(zip(notices, phrases, rarest))]
    # Only the places of indexed words are kept, as (word, position).
    looked_up = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*index), F.struct(w.alias("w"), i.alias("i")))), lambda x: x.isNotNull())
    out = F.struct(F.size(words).cast("long").alias("n_words"), F.concat(*found).alias("found"))
    return (
        docs.withColumn(spare, text_words("text")).withColumn(f"{spare}places", looked_up)
        .withColumn(name, out).select(*[c for c in docs.columns if c != name], name)
    )


def _places(notice: Notice, number: int, phrase: list[str], rarest: list[int], words: Column, places: Column) -> Column:
    """Places of one notice's key phrase: those its rarest words agree on, then compared word by word."""

    def proposed(k: int) -> Column:
        return F.transform(F.filter(places, lambda x: x.w == phrase[k]), lambda x: x.i - k)

    agreed = reduce(F.array_intersect, map(proposed, rarest))
    exact = F.filter(agreed, lambda at: (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))))
    whole = notice.text.split()
    before = next(k for k in range(len(whole)) if whole[k:k + len(phrase)] == phrase)

    def share(at: Column) -> Column:
        fitting = [F.coalesce((F.get(words, at + (k - before)) == w).cast("int"), F.lit(0)) for k, w in enumerate(whole)]
        return reduce(Column.__add__, fitting) / F.lit(float(len(whole)))

    return F.transform(exact, lambda at: F.struct(
        F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), at.cast("long").alias("word"), share(at).alias("share")))
