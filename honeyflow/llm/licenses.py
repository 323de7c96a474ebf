"""Finding license notices in whole texts with DataFrame functions.

Two searches share one pass: set phrases, wherever their words stand in a row,
and license notices, which a stretch of text matches if it holds enough of the
notice's words in any order, and those that tell the license from others.  Stretches are overlapping windows of twice the
template's length, so a notice may wrap over lines and have words put in, but
words scattered over a text make no notice.  The second search is an exact
set-similarity join of windows with notices.  Words are ordered by how rare
they are in the corpus; a window that reaches the threshold must hold one of a
notice's rarest words, so only texts with enough of a notice's words are
looked at, there only the surroundings of its rarest words, and at last each
window exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.sources.tables import load

NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KELVIN_SIGN = "\u212a"  # the one other character that lower-cases to an ASCII letter

WINDOW = 2  # words of a text block, as a multiple of the template's

# Phrases and the license each one names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

@dataclass(frozen=True)
class Notice:
    """A license's notice.  Most of its words are common to many licenses, so some must be there and others must not."""
    label: str
    text: str
    needs: str = ""
    excludes: str = ""


NOTICES = [
    Notice("mit", "released under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free charge"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", "nd sa"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu public 3", "lesser library affero"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution binary"),
]


def word_text(text: Column) -> Column:
    """A text's words, A-Z lower-cased, each followed by a space and the first by one before it."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("\u00b5"))
    words = F.btrim(F.lower(F.regexp_replace(plain, NOT_WORDS, " ")))
    return F.concat(F.lit(" "), words, F.when(words == "", "").otherwise(" "))


def count_words(words: Column) -> Column:
    """How many words a ``word_text`` has."""
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long")


def template_word_counts(docs: DataFrame, notices: list[Notice], text: str = "text") -> dict[str, int]:
    """In how many texts of the corpus each word of the templates stands between two blanks.

    Words next to a punctuation mark are not counted: the join needs an order
    of the words that puts rare ones first, and any order gives the same result.
    """
    wanted = sorted({w for n in notices for w in n.text.split()})
    held = docs.select(F.explode(F.array_intersect(
        F.split(F.lower(F.col(f"`{text}`")), " "), F.array(*[F.lit(w) for w in wanted]))).alias("word"))
    return dict.fromkeys(wanted, 0) | {r[0]: r[1] for r in held.groupBy("word").count().collect()}


def find_licenses(docs: DataFrame, phrases: dict[str, str], notices: list[Notice], threshold: float = 0.8,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to every document where phrases stand and which blocks match a template.

    New columns: ``n_words``; ``n_phrases``, the places of all phrases;
    ``first_word`` and ``last_word``, the smallest and largest word position
    at which one starts (null without any); ``phrase_labels``; and
    ``blocks``, an array of (block, label, containment) for every window that
    starts with a word of a notice, holds at least ``threshold`` of its distinct
    words, among them all that it needs, and none that it excludes.  ``block`` is the position of the window's first word; a
    window has ``WINDOW`` times as many words as the notice, or what is left
    of the text.  Null and empty texts have no words.  Repeated rows stay;
    existing columns of these names are replaced.
    """
    new = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "blocks"]
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`") for c in names], word_text(whole).alias("__words"))
    all_words = F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n.text.split()})]).cast("array<string>")
    rows = rows.withColumn("__held", F.array_intersect(F.split("__words", " "), all_words))

    places, first, last, labels = [], [], [], []
    doubled = F.replace("__words", F.lit(" "), F.lit("  "))  # so that neighbours share no space
    for phrase, label in phrases.items():
        size, spaced, apart = len(phrase.split()), f" {phrase} ", " " + phrase.replace(" ", "  ") + " "
        there = F.contains("__words", F.lit(spaced))
        rest = F.length(doubled) - F.length(F.replace(doubled, F.lit(apart), F.lit("")))
        places.append(F.when(there, rest / len(apart)).otherwise(0).cast("long"))
        first.append(F.when(there, count_words(F.concat(F.substring_index("__words", spaced, 1), F.lit(" ")))))
        last.append(F.when(there, count_words(F.col("__words")) - size
                           - count_words(F.concat(F.lit(" "), F.substring_index("__words", spaced, -1)))))
        labels.append(F.when(there, F.lit(label)))
    nothing = F.lit(None).cast("long")
    return rows.select(
        *[F.col(f"`{c}`") for c in names], count_words(F.col("__words")).alias("n_words"),
        sum(places, F.lit(0).cast("long")).alias("n_phrases"),
        F.array_min(F.array(nothing, *first)).alias("first_word"),
        F.array_max(F.array(nothing, *last)).alias("last_word"),
        F.array_distinct(F.array_compact(F.array(F.lit(None).cast("string"), *labels))).alias("phrase_labels"),
        _matching_blocks(docs, notices, threshold, text).alias("blocks"))


def _matching_blocks(docs: DataFrame, notices: list[Notice], threshold: float, text: str) -> Column:
    """The windows of ``__words`` that reach the containment threshold of a notice.

    ``__held`` has the distinct words of all notices that the text holds.
    """
    seen = template_word_counts(docs, notices, text)
    kind = "array<struct<block:int,label:string,containment:double>>"
    nothing = F.array().cast(kind)
    enough, searches = [], []
    words_of = lambda text: F.array(*[F.lit(w) for w in text.split()]).cast("array<string>")
    for notice in notices:
        by_rarity = sorted(set(notice.text.split()), key=lambda w: (seen[w], w))
        need = max(1, math.ceil(threshold * len(by_rarity) - 1e-9))
        wanted = F.array(*[F.lit(w) for w in by_rarity])
        rare = F.array(*[F.lit(w) for w in by_rarity[:len(by_rarity) - need + 1]])
        enough.append(F.size(F.array_intersect("__held", wanted)) >= need)
        searches.append((notice, WINDOW * len(notice.text.split()), need, wanted, rare))

    def windows(words: Column, notice: Notice, length: int, need: int, wanted: Column, rare: Column) -> Column:
        shared = lambda start, n: F.size(F.array_intersect(F.slice(words, start + 1, n), wanted))
        first = lambda at: F.greatest(at - (length - 1), F.lit(0))
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(rare, F.get(words, i)))
        places = F.filter(places, lambda at: shared(first(at), F.lit(2 * length - 1)) >= need)
        starts = F.array_distinct(F.flatten(F.transform(places, lambda at: F.filter(
            F.sequence(first(at), at), lambda i: F.array_contains(wanted, F.get(words, i))))))
        counted = F.transform(starts, lambda i: F.struct(i.alias("block"), shared(i, F.lit(length)).alias("n")))
        named = lambda window: ((F.size(F.array_intersect(window, words_of(notice.needs))) == len(notice.needs.split()))
                                & ~F.arrays_overlap(window, words_of(notice.excludes)))
        matching = F.filter(counted, lambda b: (b["n"] >= need) & named(F.slice(words, b["block"] + 1, F.lit(length))))
        return F.transform(matching, lambda b: F.struct(
            b["block"].alias("block"), F.lit(notice.label).alias("label"),
            (b["n"] / F.size(wanted)).alias("containment"))).cast(kind)

    # A lambda over an array of one, so that the text is split once for all notices.
    found = F.transform(F.array(F.split(F.btrim("__words"), " ")), lambda words: F.flatten(F.array(nothing, *[
        F.when(held, windows(words, *search)).otherwise(nothing) for held, search in zip(enough, searches)])))
    return F.when(reduce(or_, enough, F.lit(False)), found[0]).otherwise(nothing)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases, labels and the best template match of every document."""
    found = find_licenses(load(spark, data_dir, "documents"), PHRASES, NOTICES, keep=["doc_id"])
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    best = F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.array_union("phrase_labels", F.transform("blocks", lambda b: b["label"]))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(best).alias("score"))
