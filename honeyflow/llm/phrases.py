"""Collocations: phrases whose words stand together far more often than apart.

Every word starts a suffix, cut after the longest phrase's words.  Sorted, the
suffixes are the leaves of a tree in which a node is a phrase and its leaves'
total is the phrase's count.  The tree is built in groups of neighbouring
prefixes, each small enough for one task's memory; a prefix with too many
suffixes is spread over several groups by its next words, and only the nodes on
a group's edges have to be added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.llm.texts import pieces
from honeyflow.session import written
from honeyflow.sources.tables import load

WORDS_HELD = 4_000_000  # words whose suffixes a task counts before it hands them on
GROUP_ROWS = 1_000_000  # counted suffixes whose part of the tree one task builds
PLAIN = {"compression": "snappy", "parquet.enable.dictionary": "false"}  # hardly any suffix comes twice

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def find_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts with A-Z lower-cased, and the number of the piece that each stands in."""
    whole = np.frombuffer(b"\n".join(texts), np.uint8)
    kinds = KINDS[whole]
    inside = kinds == WORD
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[whole[inside]])])
    return words, np.searchsorted(np.flatnonzero(kinds == BREAK), starts)


def merged(columns: list[np.ndarray], span: int) -> np.ndarray:
    """One number for each row, equal where all columns are; columns hold numbers below ``span``."""
    key, most = columns[0], span
    for column in columns[1:]:
        if most * span >= 2 ** 63:
            key = np.unique(key, return_inverse=True)[1]
            most = int(key.max(initial=0)) + 1
        key, most = key * span + column, most * span
    return key


def runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the key, and where runs of equal numbers start in it."""
    order = np.argsort(key)
    return order, np.flatnonzero(np.diff(key[order], prepend=-1))


def count_suffixes(docs: DataFrame, depth: int) -> DataFrame:
    """``(suffix, n)``: how often each run of ``depth`` words starts, as counted by each task.

    A suffix has a space after each word.  Its first word is the language, quoted
    like a url.  Suffixes end with their piece, so some have fewer words; every word starts one.
    """
    def counted(lang: str, held: list[tuple[pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words = pa.concat_arrays([w for w, _ in held]).dictionary_encode()
        before = np.cumsum([0, *[int(p[-1]) + 1 for _, p in held]])
        piece = np.concatenate([p + b for (_, p), b in zip(held, before)])
        columns = [np.asarray(words.indices).astype(np.int64) + 1]
        for i in range(1, depth):
            later = np.zeros_like(columns[0])
            later[:-i] = np.where(piece[i:] == piece[:-i], columns[0][i:], 0)
            columns.append(later)
        order, starts = runs(merged(columns, len(words.dictionary) + 1))
        n = np.diff(starts, append=len(order))
        for i in range(0, len(n), 50_000):
            at = order[starts[i:i + 50_000]]
            parts = [words.dictionary.take(pa.array(c[at] - 1, mask=c[at] == 0)) for c in columns]
            suffix = pc.binary_join_element_wise(quote(lang, safe="").encode(), *parts, b"", b" ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([suffix, pa.array(n[i:i + 50_000])], ["suffix", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}
        size = 0
        for part in pieces(batches):
            langs, texts = (np.array(c.to_pylist(), object) for c in part.columns)
            for lang in set(langs):
                words, piece = find_words(texts[langs == lang].tolist())
                if len(words):
                    held.setdefault(lang, []).append((words, piece))
                    size += len(words)
            if size >= WORDS_HELD:
                for lang, some in held.items():
                    yield from counted(lang, some)
                held, size = {}, 0
        for lang, some in held.items():
            yield from counted(lang, some)

    return docs.mapInArrow(run, "suffix binary, n bigint")


def words_of(suffixes: pa.Array, depth: int) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words of the suffixes, and for each place in a suffix the number of its word from 1; 0 is none."""
    offsets = np.frombuffer(suffixes.buffers()[1], np.int32)[suffixes.offset:][:len(suffixes) + 1]
    letters = np.frombuffer(suffixes.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    spaces = np.flatnonzero(letters == 32)
    ends = np.concatenate([[0], spaces - np.arange(len(spaces))]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(spaces), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters != 32])])
    words = words.dictionary_encode()
    codes = np.append(np.asarray(words.indices).astype(np.int64) + 1, np.zeros(depth, np.int64))
    first = np.searchsorted(spaces, offsets - offsets[0])
    return words.dictionary, [np.where(first[:-1] + i < first[1:], codes[first[:-1] + i], 0) for i in range(depth + 1)]


def count_phrases(suffixes: DataFrame, depth: int, least: int, group_rows: int) -> DataFrame:
    """``(lang, words, phrase, n)``: phrases found ``least`` times or more, and each language's words as the phrase of none."""
    groups = suffixes.repartitionByRange(1 + suffixes.count() // group_rows, "suffix")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        suffixes = rows["suffix"].combine_chunks()
        words, columns = words_of(suffixes, depth)
        order, leaves = runs(merged(columns, len(words) + 1))
        totals = np.add.reduceat(np.asarray(rows["n"])[order], leaves)
        # Other groups may hold more of the phrases that the outermost suffixes start with.
        outer = [pc.index(suffixes, end).as_py() for end in pc.min_max(suffixes).values()]
        outer = np.searchsorted(leaves, np.argsort(order)[outer], side="right") - 1
        columns = [c[order[leaves]] for c in columns]
        starts = np.arange(len(leaves)) == 0
        for level in range(depth + 1):
            starts[1:] |= columns[level][1:] != columns[level][:-1]
            nodes = np.flatnonzero(starts)
            n = np.add.reduceat(totals, nodes)
            wanted = (n >= least) | (level == 0)
            wanted[np.searchsorted(nodes, outer, side="right") - 1] = True
            wanted &= columns[level][nodes] > 0
            for i in range(0, int(wanted.sum()), 50_000):
                at = nodes[wanted][i:i + 50_000]
                lang, *parts = [words.take(pa.array(c[at] - 1)) for c in columns[:level + 1]]
                phrase = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(at), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([unquote(x.decode()) for x in lang.to_pylist()]), pa.array(np.full(len(at), level, np.int32)),
                                                  phrase, pa.array(n[wanted][i:i + 50_000])], ["lang", "words", "phrase", "n"])

    nodes = groups.mapInArrow(run, "lang string, words int, phrase binary, n bigint")
    return nodes.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n")) \
        .where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, text: str = "text",
                 lang: str = "lang", group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    Words end at spaces and tabs, and no phrase spans a line end or one of ``.,;:!?``;
    A-Z are lower-cased.  A phrase counts if it occurs ``least`` times or more
    (``a``), overlaps included.  It is cut in two where that gives the lowest
    ``score``: a million times ``a * a / (l * r)``, rounded down, where ``l`` and
    ``r`` count its two parts.  Of equal cuts the first is taken.  Phrases that stand inside a longer one in at
    least ``covered`` percent of their places are left out.  Ranks go by score,
    ``a`` and phrase; ``n`` counts all words of the language.

    Null texts are empty, texts without a language form the language ``und``,
    and repeated rows count as often as they occur.  Other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("__text"))
    suffixes = written(count_suffixes(source, longest), "suffixes", **PLAIN)
    counts = written(count_phrases(suffixes, longest, least, group_rows), "phrases")

    words = F.split("phrase", " ")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("parts"))
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", F.concat_ws(" ", F.slice("parts", F.lit(1), F.col("cut"))).alias("left"),
        F.concat_ws(" ", F.slice("parts", F.col("cut") + 1, F.col("words"))).alias("right"))
    part = lambda name, count: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]) \
        .withColumn("over", exact("a") * exact("a") * F.lit(1_000_000)).withColumn("under", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), "
                   "i -> concat_ws(' ', slice(parts, i, k)))))")
    longer = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    sizes = counts.where("words = 0").select("lang", "n")
    return left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(load(spark, data_dir, "documents"))
