"""Dropping lines that many documents share, such as menus and notices.

Documents are dealt into shards of a few megabytes.  For each shard, a minimal
perfect hash gives every widely shared line in it a place in flat arrays: a
fingerprint of the line, how many documents hold it, and which one keeps it.
The shard's documents look their lines up there.  A line that stands in every
document so meets each shard once, not each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import pieces
from honeyflow.session import written
from honeyflow.sources.tables import load

SHARD_BYTES = 16 << 20  # text of a shard, about


class PerfectHash:
    """Gives each of n distinct 128-bit keys a place of its own below n, in about three bits a key.

    Keys that share their slot with no other take it; the rest try again in a
    smaller table.  A key's place is its slot's rank among those taken.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = 64 * (1 + len(keys) // 50)
            slots = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = taken + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((size, bits, ranks))
            taken, keys = int(ranks[-1]), keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; some place or -1 for a key that the hash was not built on."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            slots = self._slots(keys[left], level, size)
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (ranks[slots >> 6] + below)[hit]
            left = left[~hit]
        return found


class SharedLines:
    """The widely shared lines of a shard: their fingerprints, document counts and keepers, by place."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash.places(keys))
        self.marks, self.counts, self.keepers = keys[order, 1], counts[order], keepers[order]

    def copies(self, keys: np.ndarray, readers: np.ndarray) -> np.ndarray:
        """In how many documents each line stands if its reader must drop it, else 0."""
        if not len(self.marks):
            return np.zeros(len(keys), np.int64)
        at = self.hash.places(keys)
        drop = (at >= 0) & (self.marks[at] == keys[:, 1]) & (self.keepers[at] != readers)
        return np.where(drop, self.counts[at], 0)


def long_keys(lines: list[bytes], least: int) -> Iterator[tuple[int, bytes]]:
    """Number and digest of each line whose key, stripped and with A-Z lower-cased, has ``least`` code points."""
    for i, line in enumerate(lines):
        if len(line) >= least:
            key = line.strip().lower()
            if len(key) >= 4 * least or len(key) >= least and len(key.decode(errors="replace")) >= least:
                yield i, xxhash.xxh3_128_digest(key)


def digests(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


def shared_lines(docs: DataFrame, key: str, least: int, documents: int) -> DataFrame:
    """``(shard, high, low, n, keeper)``: the lines of each shard that stand in enough documents of any shard."""
    fields = T.StructType([T.StructField("shard", T.LongType()), T.StructField("high", T.LongType()),
                           T.StructField("low", T.LongType()), T.StructField("last", docs.schema[key].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            each = [{d for _, d in long_keys(text.split(b"\n"), least)} for text in part.column(2).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(each)), [len(e) for e in each]))
            lines = digests(list(chain.from_iterable(each))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), pa.array(lines[:, 0]), pa.array(lines[:, 1]), part.column(1).take(rows)], fields.names)

    found = docs.select("__shard", F.col(f"`{key}`"), "__text").mapInArrow(run, fields)
    placed = written(found.groupBy("high", "low", "shard").agg(F.count("*").alias("n"), F.max("last").alias("last")), "lines")
    common = placed.groupBy("high", "low").agg(F.sum("n").alias("n"), F.xxhash64(F.max("last")).alias("keeper")) \
        .where(F.col("n") >= documents)
    return placed.select("shard", "high", "low").join(common, ["high", "low"])


def without_shared_lines(docs: DataFrame, least: int = 20, documents: int = 3, text: str = "text", key: str = "doc_id",
                         keep: list[str] | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    r"""``keep`` columns plus ``n_lines, n_dropped, most_copies, kept_text`` for every document.

    Texts are split at ``\n``.  Lines are the same if they are equal once white
    space at their ends is stripped and A-Z lower-cased.  Those with at least
    ``least`` code points that stand in at least ``documents`` documents are
    dropped everywhere but in the document with the largest ``key``, which keeps
    all its lines.  ``most_copies`` is the number of documents that hold the most
    common of the dropped lines (0: none was dropped).

    A null text is empty, and an empty text is one empty line.  Repeated rows
    count as documents of their own, and those with the largest key all keep the
    line; a null key is the smallest.  New columns replace kept ones of the same name.
    """
    fields = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                           T.StructField("most_copies", T.LongType()), T.StructField("kept_text", T.BinaryType())])
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in fields.names]
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    shard = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")), F.lit(1 + size // shard_bytes))
    whole = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    shared = shared_lines(docs.select(F.col(f"`{key}`"), shard.alias("__shard"), whole.alias("__text")), key, least, documents)

    # A shard's shared lines come before its documents.
    lines = shared.select(F.col("shard").alias("__shard"), F.col("high").alias("__high"), F.col("low").alias("__low"),
                          F.col("n").alias("__n"), F.col("keeper").alias("__who"), F.lit(b"").alias("__text"))
    nothing = F.lit(None).cast("bigint")
    texts = docs.select(shard.alias("__shard"), nothing.alias("__high"), nothing.alias("__low"), nothing.alias("__n"),
                        F.xxhash64(F.col(f"`{key}`")).alias("__who"), *[F.col(f"`{c}`") for c in keep], whole.alias("__text"))
    together = texts.unionByName(lines, allowMissingColumns=True) \
        .repartition("__shard").sortWithinPartitions("__shard", F.col("__n").isNull())
    schema = T.StructType([docs.schema[c] for c in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        at, shared = None, SharedLines(*no_lines())
        for part in pieces(batches):
            numbers = [np.asarray(part.column(i).fill_null(0)) for i in range(5)]
            is_text = np.asarray(part.column(3).is_null())
            cuts = np.flatnonzero((np.diff(numbers[0]) != 0) | (np.diff(is_text.astype(int)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(is_text)]):
                if low == high:
                    continue
                if at != numbers[0][low]:
                    at, shared, held = numbers[0][low], SharedLines(*no_lines()), []
                if not is_text[low]:
                    held.append(np.stack([n[low:high] for n in numbers[1:]]))
                    continue
                if held:
                    rows = np.concatenate(held, axis=1)
                    shared, held = SharedLines(np.ascontiguousarray(rows[:2].T).view(np.uint64), rows[2], rows[3]), []
                some = part.slice(low, high - low)
                made = _dropped(some.column(part.num_columns - 1).to_pylist(), numbers[4][low:high], shared, least)
                yield pa.RecordBatch.from_arrays(some.columns[5:-1] + made, schema.names)

    made = together.mapInArrow(run, schema)
    return made.withColumn("kept_text", F.col("kept_text").cast("string"))


def no_lines() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.zeros((0, 2), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)


def _dropped(texts: list[bytes], readers: np.ndarray, shared: SharedLines, least: int) -> list[pa.Array]:
    """Line counts, dropped lines, their widest spread and the rest of each text."""
    lines = [text.split(b"\n") for text in texts]
    rows, numbers, found = [], [], []
    for row, each in enumerate(lines):
        for i, digest in long_keys(each, least):
            rows.append(row)
            numbers.append(i)
            found.append(digest)
    rows = np.array(rows, np.int64)
    copies = shared.copies(digests(found), readers[rows])
    dropped, most = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    kept = list(texts)
    gone = np.flatnonzero(copies)
    np.add.at(dropped, rows[gone], 1)
    np.maximum.at(most, rows[gone], copies[gone])
    for row, places in zip(*_runs(rows[gone], gone)):
        out = {numbers[i] for i in places}
        kept[row] = b"\n".join(line for i, line in enumerate(lines[row]) if i not in out)
    return [pa.array([len(each) for each in lines], pa.int64()), pa.array(dropped), pa.array(most), pa.array(kept, pa.binary())]


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Sorted keys without repeats, and the values of each."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first].tolist(), np.split(values, first[1:])


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of what stays."""
    found = without_shared_lines(load(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "most_copies")
