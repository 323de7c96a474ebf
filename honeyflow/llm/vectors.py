"""Near-duplicate embeddings by product quantisation, with exact cosines at the end.

Vectors of a label are kept in inverted lists around coarse centroids, each as
a short code of its residual.  A vector visits its own list and every other
whose border is near.  A pair on two sides of a border is at least as far apart
as both its vectors' distances to the border together, so visiting within half
the radius that the cosine threshold sets finds every pair.  Table look-ups of distances to the codes, widened by each code's own error, leave few pairs
for the exact cosine and drop none that reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.trees import bounded_sample
from honeyflow.operators.components import connected_components, spanning_links
from honeyflow.session import written
from honeyflow.sources.tables import load

SAMPLE = 16_000  # vectors that centroids and codes are fitted on, at most
PARTS, CODES = 8, 32  # subspaces of a code, and codewords of each
BLOCK = 1024  # vectors of a list that one step compares with as many visitors
SLACK = 1e-7


@dataclass
class Index:
    """Coarse centroids, and the codewords of each subspace of the residuals."""
    centroids: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and how far each residual is from what its code stands for."""
        codes, error = np.empty((len(residuals), len(self.parts)), np.uint8), np.zeros(len(residuals))
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            far = squared(residuals[:, part], words)
            codes[:, i] = far.argmin(axis=1)
            error += np.maximum(far.min(axis=1), 0)
        return codes, np.sqrt(error)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T


def k_means(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = squared(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_index(vectors: np.ndarray, lists: int, seed: int = 1) -> Index:
    random = np.random.default_rng(seed)
    centroids = k_means(vectors, lists, random)
    rest = vectors - centroids[squared(vectors, centroids).argmin(axis=1)]
    parts = [p for p in np.array_split(np.arange(vectors.shape[1]), PARTS) if len(p)]
    return Index(centroids, parts, [k_means(rest[:, p], CODES, random) for p in parts])


def units(vectors: list[list[float]]) -> np.ndarray:
    raw = np.array(vectors, np.float64)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def flat_units(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Unit vectors of one length, straight from their Arrow column."""
    raw = np.asarray(vectors.flatten()).astype(np.float64).reshape(-1, size)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def usable(vector: Column, label: Column) -> Column:
    """Vectors that can have a cosine: labelled, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.93, vector: str = "embedding", label: str = "label",
                 key: str = "vec_id", block: int = BLOCK) -> DataFrame:
    """``(key, n_links, component_id)`` for every vector.

    Vectors of the same label and length are linked if their cosine is at least
    ``threshold``.  ``n_links`` counts a vector's direct links, equal vectors
    included, and ``component_id`` is the smallest ``key`` that links lead to,
    the vector's own included.  Vectors without a label or a cosine (null,
    empty, zero, or with a null or non-finite component) have no links and are
    components of their own.  Repeated rows stay and are linked to each other.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("node", F.when(usable(F.col("vector"), F.col("label")), F.xxhash64("label", "vector")))
    distinct = written(rows.where("node is not null").groupBy("node", "label", "vector").agg(
        F.count("*").alias("n"), F.min("key").alias("least")), "distinct-vectors")
    total = distinct.count()
    indexes: dict[int, Index] = {}
    samples: dict[int, list] = {}
    chosen = written(bounded_sample(distinct, "node", SAMPLE).select("vector"), "sample")  # the driver gets these rows only
    for (sample,) in chosen.collect():
        samples.setdefault(len(sample), []).append(sample)
    for size, sample in samples.items():
        lists = int(min(math.sqrt(total), len(sample) / 16))
        indexes[size] = fit_index(units(sample), max(1, lists))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    found = written(_search(distinct, indexes, threshold, reach, block), "vector-links")

    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b is not null"))
    named = (distinct.select("node", "n", "least").join(counts, F.col("node") == F.col("a"), "left").drop("a")
             .join(parts.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(
        "node", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def _search(distinct: DataFrame, indexes: dict[int, Index], threshold: float, reach: float, block: int) -> DataFrame:
    """Links as ``(a, null, links)`` counts of a vector, and ``(a, b, null)`` trees that connect them."""
    apart = {size: np.sqrt(np.maximum(squared(x.centroids, x.centroids), 0)) for size, x in indexes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            sizes = np.asarray(vectors.value_lengths())
            for size in np.unique(sizes):
                index = indexes.get(int(size)) or Index(np.zeros((1, size)), [], [])
                between = apart.get(int(size), np.zeros((1, 1)))
                same = np.flatnonzero(sizes == size)
                for at in np.array_split(same, 1 + len(same) // 1000):
                    far = squared(flat_units(vectors.take(pa.array(at)), size), index.centroids)
                    own = far.argmin(axis=1)
                    border = (far - far[np.arange(len(at)), own][:, None]) / np.maximum(2 * between[own], 1e-12)
                    border[np.arange(len(at)), own] = -1
                    row, lists = np.nonzero(border <= reach / 2 + SLACK)
                    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(at)))])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(own, pa.int32()),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lists, pa.int32()))],
                        ["node", "home", "lists"])

    homes = distinct.select("node", "vector").mapInArrow(place, "node bigint, home int, lists array<int>")
    homes = written(homes.join(distinct.select("node", "label", F.size("vector").alias("size")), "node"), "vector-lists")
    placed = homes.select("*", F.explode("lists").alias("list"))
    cell = ["label", "size", "list"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if(F.col("home") == F.col("list")) / block).cast("int").alias("members"),
                                      F.ceil(F.count("*") / block).cast("int").alias("visitors")).where("members > 0")
    # Every block of members meets every block of visitors; a vector is copied once for each block it meets.
    sized = placed.join(sizes, cell)
    turn = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    kept = ["node", "home", *cell]
    visits = sized.select(*kept, F.lit(None).cast("array<int>").alias("lists"), turn("visitors").alias("v"),
                          F.explode(upto("members")).alias("m"))
    stays = sized.where("home = list").select(*kept, "lists", F.explode(upto("visitors")).alias("v"), turn("members").alias("m"))
    group = [*cell, "m", "v"]
    met = (visits.unionByName(stays).join(distinct.select("node", "vector", "n"), "node")
           .select(F.xxhash64(*group).alias("meeting"), *group, "node", "home", "n", "lists", "vector")
           .repartition("meeting", *group).sortWithinPartitions("meeting", *group).drop("label", "m", "v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            meeting = np.asarray(batch.column(0))
            cuts = [0, *(np.flatnonzero(np.diff(meeting)) + 1), len(meeting)]
            for low, high in zip(cuts, cuts[1:]):
                if held and high > low and held[-1].column(0)[0].as_py() != meeting[low]:
                    yield from _links(pa.Table.from_batches(held), indexes, threshold, reach)
                    held = []
                if high > low:
                    held.append(batch.slice(low, high - low))
        if held:
            yield from _links(pa.Table.from_batches(held), indexes, threshold, reach)

    return met.mapInArrow(compare, "a bigint, b bigint, links bigint")


def _links(rows: pa.Table, indexes: dict[int, Index], threshold: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Compare a block of visitors with a block of a list's members.

    A visitor counts the members it is linked to.  Members count their visitors
    only where they do not visit the other's list themselves.
    """
    rows = rows.combine_chunks()
    size, at = rows["size"][0].as_py(), rows["list"][0].as_py()
    stays = np.asarray(rows["lists"].is_valid())
    if stays.all() or not stays.any():
        return
    index = indexes.get(size) or Index(np.zeros((1, size)), [], [])
    here, come = np.flatnonzero(stays), np.flatnonzero(~stays)
    vectors = flat_units(rows["vector"].combine_chunks(), size)
    node, weight, home = (np.asarray(rows[c]) for c in ("node", "n", "home"))
    members, visitors, nodes, own = vectors[here], vectors[come], node[here], node[come]
    lists = rows["lists"].take(pa.array(here)).combine_chunks()
    returns = np.zeros((len(here), len(index.centroids)), bool)
    returns[np.repeat(np.arange(len(here)), np.asarray(lists.value_lengths())), np.asarray(lists.flatten())] = True
    codes, error = index.encode(members - index.centroids[at])
    links, back, pairs = np.zeros(len(come), np.int64), np.zeros(len(here), np.int64), []
    for low in range(0, len(come), 256):
        some = visitors[low:low + 256]
        far = np.zeros((len(some), len(here)))
        for i, (part, words) in enumerate(zip(index.parts, index.words)):
            far += squared((some - index.centroids[at])[:, part], words)[:, codes[:, i]]
        a, b = np.nonzero((far <= (reach + error + SLACK) ** 2) & (own[low:low + 256, None] != nodes))
        near = np.concatenate([np.einsum("ij,ij->i", some[a[i:i + 50_000]], members[b[i:i + 50_000]]) >= threshold
                               for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
        a, b = a[near] + low, b[near]
        np.add.at(links, a, weight[here][b])
        once = ~returns[b, home[come][a]]
        np.add.at(back, b[once], weight[come][a[once]])
        pairs.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    both, inverse = np.unique(np.concatenate([own, nodes]), return_inverse=True)
    root = both[spanning_links(len(both), inverse[a], inverse[len(own) + b])]
    moved = root != both
    counted, counts = np.concatenate([own, nodes]), np.concatenate([links, back])
    counted, counts = counted[counts > 0], counts[counts > 0]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([counted, both[moved]])),
         pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(root[moved])]),
         pa.concat_arrays([pa.array(counts), pa.nulls(int(moved.sum()), pa.int64())])], ["a", "b", "links"])


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate links and group of every embedding, and whether it stays."""
    found = near_vectors(load(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
