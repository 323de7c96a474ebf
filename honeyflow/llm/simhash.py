"""Near-duplicate documents by SimHash, found with covering bit masks.

Fingerprints of similar texts differ in few of their 64 bits.  Each bit gets a
non-zero code of ``radius + 1`` bits, and each non-zero vector of that many
bits is a mask that covers the bits whose code has an odd overlap with it.  For any
``radius`` bits there is a vector that is orthogonal to all their codes, so
two fingerprints that differ in these bits alone agree on everything that its
mask covers.  Grouping by each mask's bits therefore misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import with_text_columns
from honeyflow.operators.components import connected_components, spanning_links
from honeyflow.session import work_dir
from honeyflow.sources.tables import load

BITS = 64
COMPARED_AT_ONCE = 1024  # fingerprints of a group up to which all are compared with all
GROUP_SIZE = 200_000  # fingerprints of a group beyond which its search is dealt to several tasks


def fingerprint(whole: bytes, shingle: int) -> int:
    """The SimHash of a text: bit i is set if it is in over half the shingles' XXH64 values."""
    words = whole.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    n = len(words) - shingle + 1
    ones = np.zeros(BITS, np.uint64)
    digests = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, n)
    for i in range(0, n, 1 << 16):
        part = digests[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a signed bigint); 0 for a null or blank text."""
    return with_text_columns(
        docs, text, docs.columns if keep is None else keep, T.StructType([T.StructField("fingerprint", T.LongType())]),
        lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)])


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bits, at least one covers none of them."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & vector).bit_count() % 2)
            for vector in range(1, 2 ** (radius + 1))]


def near_pairs(prints: np.ndarray, radius: int, free: int, first: int | None = None) -> np.ndarray:
    """Each fingerprint's smallest index reachable over links of at most ``radius`` bits.

    Small groups are compared pair by pair.  In larger ones, fingerprints that
    are equal once ``radius`` of the ``free`` bits (those in which the group's
    members may differ) are cleared lie within the radius; sorting finds them
    without looking at pairs.  ``first`` limits this to sets of bits that begin
    with that bit, which is how several tasks share one group.
    """
    n = len(prints)
    if n <= COMPARED_AT_ONCE and first is None:
        a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, 1))
        return spanning_links(n, a, b)
    places = [i for i in range(BITS) if free >> i & 1]
    root = np.arange(n)
    for chosen in combinations(places, min(radius, len(places))):
        if first is not None and (chosen[0] if chosen else None) != first:
            continue
        cleared = prints & ~np.uint64(sum(1 << i for i in chosen))
        order = np.argsort(cleared, kind="stable")
        same = cleared[order[1:]] == cleared[order[:-1]]
        a, b = order[:-1][same], order[1:][same]
        apart = root[a] != root[b]
        if apart.any():
            root = spanning_links(n, root[a[apart]], root[b[apart]])[root]
    return root


def link_fingerprints(prints: DataFrame, radius: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """``(a, b)`` links that connect all of the distinct ``fingerprint`` values within ``radius`` bits.

    Within each group that a mask brings together, a spanning tree of the links
    stands for all of them.  Groups beyond ``group_size`` are searched by
    several tasks, one for each first bit.
    """
    masks = covering_masks(radius)
    signed = lambda mask: mask - (1 << BITS) if mask >> BITS - 1 else mask
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("mask", "shared"))
    sizes = keyed.groupBy("mask", "shared").count().where("count > 1")
    places = F.array(*[F.array(*[F.lit(i) for i in range(BITS) if not m >> i & 1]) for m in masks])
    share = F.when(F.col("count") > group_size, F.get(places, F.col("mask"))).otherwise(F.array(F.lit(-1)))
    grouped = (keyed.join(sizes, ["mask", "shared"]).withColumn("first", F.explode(share))
               .repartition("mask", "shared", "first").sortWithinPartitions("mask", "shared", "first")
               .select("mask", "shared", "first", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (mask, _, first), values in groups(batches):
            found = values.view(np.uint64)
            root = near_pairs(found, radius, ~masks[mask] & (1 << BITS) - 1, None if first < 0 else first)
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], ["a", "b"])

    return grouped.mapInArrow(run, "a bigint, b bigint")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Runs of equal keys in sorted batches: the key columns' values and the last column."""
    held_key, held = None, []
    for batch in batches:
        *keys, values = [np.asarray(c) for c in batch.columns]
        if not len(values):
            continue
        changed = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        bounds = [0, *(np.flatnonzero(changed) + 1), len(values)]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(int(k[start]) for k in keys)
            if key != held_key:
                if held:
                    yield held_key, np.concatenate(held)
                held_key, held = key, []
            held.append(values[start:end])
    if held:
        yield held_key, np.concatenate(held)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``key`` that links lead to, the document's
    own included.  Equal texts, null and blank ones too, have equal
    fingerprints and so are linked.  Null keys do not count as ids: only a
    component that has no other has a null id.  Repeated rows stay.
    """
    work_dir(docs.sparkSession)  # makes sure that checkpoints have a shared folder
    marked = with_fingerprint(docs, shingle, text, [key]).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    linked = connected_components(link_fingerprints(prints.select("fingerprint"), radius))
    named = prints.join(linked, prints["fingerprint"] == linked["node"]).select("fingerprint", "least", "component")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = named.join(least, "component").select("fingerprint", "component_id", F.lit(True).alias("linked"))
    own = prints.join(moved, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least")).alias("component_id"))
    return marked.join(own, "fingerprint").select(F.col(key), "fingerprint", "component_id")


def deduplicated(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``key``.

    ``key`` names a document, so rows that repeat it stay or go together;
    rows without one stay.
    """
    found = near_duplicates(docs.select(key, text), shingle, radius, text, key)
    repeats = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(repeats, key, "left_anti")


def clustered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
