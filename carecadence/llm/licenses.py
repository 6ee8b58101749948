"""License notices in texts, found with DataFrame functions alone.

Every known notice is a list of words with mandatory key phrases. The index holds one word per notice,
the rarest of its key words (by inverse document frequency among the notices), with its position. A
text's words are looked up there; each hit fixes where the notice would have to start, and the words
around it at the same relative positions must then agree: the key phrases in full, the rest of the
notice in part.

Nothing is shuffled: a text is searched within its own row, in time proportional to its length.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice's wording, lower case, words parted by spaces; ``key`` is the part that must stand
    in full."""

    label: str
    wording: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.wording.split()

    @property
    def key_start(self) -> int:
        words, key = self.words, self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


# Short phrases that are a finding in themselves, wherever they stand.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
# Usual sentences of license notices.
NOTICES = [
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("lgpl", "gnu lesser general public license version 3", "lesser general public license"),
    Notice("agpl", "gnu affero general public license version 3", "affero general public license"),
    Notice("mpl", "mozilla public license version 2 0", "mozilla public license"),
    Notice("unlicense", "released into the public domain", "into the public domain"),
]


def index_words(notices: list[Notice]) -> list[tuple[str, int]]:
    """The rarest key word of each notice and its position in the wording. Of equally rare words the
    longest is taken, then the first."""
    spread = Counter(word for notice in notices for word in set(notice.words))
    chosen = []
    for notice in notices:
        key = notice.key.split()
        word = min(key, key=lambda w: (spread[w], -len(w)))
        chosen.append((word, notice.key_start + key.index(word)))
    return chosen


def _agrees(words: Column, start: Column, at: int, word: str) -> Column:
    return F.coalesce(F.get(words, start + F.lit(at)) == word, F.lit(False))


def with_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``into``:

    n_words; n_base, first_word and last_word: places of the ``PHRASES``, and the smallest and largest
    start of one in words from 0 (null without any); base_labels and labels: those found of the phrases,
    and of phrases and notices, distinct, sorted and comma-joined; score: the best agreement with a
    whole notice or phrase, from 0 to 1.

    Words are runs of ASCII letters and digits and any characters beyond ASCII. A null text is an empty
    one, with no words and empty labels. Rows are independent; a column already named ``into`` is
    replaced, all others pass through.
    """
    notices = PHRASES + NOTICES
    index = index_words(notices)
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))  # separators are the same in either case
    words = F.array_remove(F.split(lowered, SEPARATORS), "")
    indexed = sorted({word for word, _ in index})
    hits = F.filter(
        F.transform("_lic.words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at")))),
        lambda hit: hit.isNotNull(),
    )
    # Each step is a projection of its own: later steps refer to a finding often, and it is made once.
    scanned = docs.withColumn("_lic", F.struct(words.alias("words")))
    scanned = scanned.withColumn("_hits", hits)

    def places(notice: Notice, word: str, position: int) -> Column:
        own = F.filter("_hits", lambda hit: hit["word"] == word)
        starts = F.transform(own, lambda hit: hit["at"] - F.lit(position))
        key = list(enumerate(notice.key.split(), notice.key_start))
        holds = F.filter(starts, lambda s: reduce(and_, (_agrees(F.col("_lic.words"), s, i, w) for i, w in key)))
        parts = list(enumerate(notice.words))

        def place(s: Column) -> Column:
            share = reduce(add, (_agrees(F.col("_lic.words"), s, i, w).cast("int") for i, w in parts)) / len(parts)
            return F.struct(F.lit(notice.label).alias("label"), s.cast("long").alias("start"), share.alias("share"))

        return F.transform(holds, place)

    found = [places(notice, *where) for notice, where in zip(notices, index, strict=True)]
    none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")
    any_hit = F.size("_hits") > 0
    scanned = scanned.withColumn("_base", F.when(any_hit, F.concat(*found[: len(PHRASES)])).otherwise(none))
    scanned = scanned.withColumn("_more", F.when(any_hit, F.concat(*found[len(PHRASES) :])).otherwise(none))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    base, both = F.col("_base"), F.concat("_base", "_more")
    starts = F.transform(base, lambda p: p["start"])
    result = F.struct(
        F.size("_lic.words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
    return scanned.withColumn(into, result).drop(*({"_lic", "_hits", "_base", "_more"} - {into}))
