"""Quality rules on how far a document's make-up is from that of its language.

Two histograms describe a document: the classes of its characters, and its
share of each of the language's most common words.  The references are the
same histograms over all documents of the language.  A document fails if the
Jensen-Shannon distance of either is too large; short texts, whose histograms
mean little, are left to the plain counts.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import short_name, with_text_columns, word_counts
from honeyflow.session import written
from honeyflow.sources.tables import load

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = {
    b" lower": b"abcdefghijklmnopqrstuvwxyz", b" upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" digit": b"0123456789",
    b" blank": BLANKS, b" mark": b".,;:!?'\"()-", b" symbol": b"#*$%&|<>=+~^_{}[]\\/@`",
    b" other": bytes([*range(9), *range(14, 32), *range(127, 256)])}
ALL_WORDS = b" words"
COMMON_WORDS = 40
LONGEST = 32  # bytes of a word that references hold; longer words go by a digest

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def character_classes(whole: bytes) -> dict[bytes, int]:
    """How many bytes of each character class a text has; keys start with a blank, as no word does."""
    return {name: len(whole) - len(whole.translate(None, members)) for name, members in CHARACTER_CLASSES.items()}


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words covered by windows of ``size`` words that stand in ``words`` twice or more."""
    windows = list(zip(*[words[i:] for i in range(size)]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered += at + size - max(at, end)
            end = at + size
    return covered


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance with base 2: 0 for equal, 1 for disjoint histograms."""
    p, q = p / max(p.sum(), 1e-300), q / max(q.sum(), 1e-300)
    m = (p + q) / 2
    part = lambda x: np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0]))
    return float(np.sqrt(max(0.0, (part(p) + part(q)) / 2)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, reference)``: character classes and common words of each language, counted over all of ``docs``.

    Common words are the ``COMMON_WORDS`` that occur most, of whatever length,
    so a reference, which is JSON, has a bounded size.  The row with a null
    language counts all documents, those without a language included.
    """
    tally = lambda whole: {ALL_WORDS: len(whole.split())} | character_classes(whole)
    counts = written(word_counts(docs, text, lang, longest=LONGEST, extra=tally), "language-words")
    counts = (counts.where("by is not null").select("by", "word", "n")
              .union(counts.groupBy("word").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string"), "word", "n")))
    order = Window.partitionBy("by", F.substring("word", 1, 1) == F.lit(b" ")).orderBy(F.desc("n"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS)
    held = F.array_sort(F.collect_list(F.struct(F.hex("word").alias("word"), "n")))
    return written(ranked.groupBy(F.col("by").alias("lang")).agg(
        F.to_json(F.map_from_entries(held)).alias("reference")), "language-references")


@lru_cache(maxsize=1000)
def histograms(reference: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A reference's common words, its character classes, and how often each common word and any other occurs."""
    counts = {bytes.fromhex(word): n for word, n in json.loads(reference).items()}
    common = {word: n for word, n in counts.items() if word[:1] != b" "}
    return (list(common), np.array([counts.get(c, 0) for c in CHARACTER_CLASSES], float),
            np.array([*common.values(), counts.get(ALL_WORDS, 0) - sum(common.values())], float))


def describe_divergence(docs: DataFrame, references: DataFrame, text: str = "text", lang: str = "lang",
                        keep: list[str] | None = None) -> DataFrame:
    """Add ``COUNTS``, ``char_distance`` and ``word_distance`` to every document.

    Documents without a language, or of one that ``references`` lack, are
    compared with the reference of all documents.  A null or blank text counts
    0 everywhere and has distance 0, and so has any text if there are no
    references.  Repeated rows stay; existing columns of these names are replaced.
    """
    whole_corpus = (references.where("lang is null").select("reference").first() or [None])[0]
    keep = docs.columns if keep is None else keep
    named = references.where("lang is not null").select(F.col("lang").alias("__lang"), F.col("reference").alias("__reference"))
    docs = docs.join(named, F.col(f"`{lang}`").cast("string") == F.col("__lang"), "left")

    def compute(texts: list[bytes], own_references: list[str | None]) -> list:
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        apart = np.zeros((len(texts), 2))
        for i, (whole, reference) in enumerate(zip(texts, own_references)):
            words = whole.split()
            if not words:
                continue
            lines = [x for x in whole.split(b"\n") if x.strip(BLANKS)]
            characters = len(whole.decode("utf-8", "replace"))
            counts[i] = (len(words), characters - (len(whole) - len(whole.translate(None, BLANKS))),
                         len(whole) - len(whole.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                         repeated_window_words(words))
            reference = reference or whole_corpus
            if reference:
                common, classes, often = histograms(reference)
                tally = Counter(whole.lower().split())
                if any(w[:1] == b"\n" for w in common):
                    tally.update({short_name(w, LONGEST): n for w, n in tally.items() if len(w) > LONGEST})
                mine = np.array([*[tally.get(w, 0) for w in common], 0], float)
                mine[-1] = len(words) - mine.sum()
                own = np.array(list(character_classes(whole).values()), float)
                apart[i] = distance(own, classes), distance(mine, often)
        return [*counts.T, *apart.T]

    fields = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField(c, T.DoubleType()) for c in ("char_distance", "word_distance")])
    return with_text_columns(docs, text, keep, fields, compute, also=("__reference",))


def fails_counts(min_words: int = 10, most_repeated: int = 20) -> Column:
    """Texts that are too short, or of whose words more than ``most_repeated`` % stand in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def fails_divergence(min_words: int = 50, most_char: float = 0.32, most_word: float = 0.45) -> Column:
    """Texts long enough to judge whose make-up is too far from that of their language."""
    return (F.col("n_words") >= min_words) & ((F.col("char_distance") > most_char) | (F.col("word_distance") > most_word))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document, and whether the rules keep it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    described = describe_divergence(docs, language_references(docs), keep=["doc_id"])
    return described.select("doc_id", *COUNTS, fails_counts().alias("base_failed"),
                            (~fails_counts() & ~fails_divergence()).alias("kept"), "char_distance", "word_distance")
