"""Whitening embeddings: uncorrelated components of variance one.

The covariance of all distinct vectors is added up in whole numbers by Spark,
so it does not depend on how the rows are dealt.  Its eigenvectors start from a
solver in single precision.  Matrix products in higher precision then correct
all of them at once, with an error that squares at every step.  Eigenvalues too
close to be told apart at a step get a small solver run of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.session import written
from honeyflow.sources.tables import load

STEPS, OFFSET = 64, 1_000_000  # vectors are fitted on floor(STEPS * entry) + OFFSET
LARGEST = 2.0 ** 40  # entries from this size on count as not finite
ROUNDS = 40


@dataclass
class Whitener:
    """What takes vectors of one length to their components."""
    n: int
    sums: np.ndarray  # whole numbers of any size
    centre: np.ndarray  # the mean, rounded
    rest: np.ndarray  # what the rounding took from the mean
    axes: np.ndarray  # one column for each component, divided by its deviation
    explained: np.ndarray
    identity_error: float = 0.0

    def components(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sums) ** 2``, exact; null if it takes more than 63 bits."""
        far = int(np.abs(x - self.centre).max(initial=0)) + 1
        whole = (self.n * far) ** 2 * x.shape[1] < 2 ** 62
        y = (x - self.centre).astype(np.int64 if whole else object)
        shift = (self.sums - self.n * self.centre.astype(object)).astype(y.dtype)
        return [int(v) if v < 2 ** 63 else None for v in ((self.n * y - shift) ** 2).sum(axis=1)]


def lattice(vector: Column) -> Column:
    """The vector in whole numbers; null if it has a null or non-finite entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + OFFSET))


def by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes = np.asarray(vectors.value_lengths())
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield at, np.asarray(vectors.take(pa.array(at)).flatten()).reshape(-1, size)


def totals(xs: DataFrame, moments: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For each vector length, the sums of ``moments(matrix)`` over all vectors.

    Every task adds up its own rows and Spark adds up the tasks, so that only
    the sums themselves reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_length(batch.column(0)):
                held[x.shape[1]] = held.get(x.shape[1], 0) + moments(x)
        for size, sums in held.items():
            values = [Decimal(v) for v in sums] if kind.startswith("decimal") else sums
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), size)), pa.array(np.arange(len(sums))),
                 pa.array(values, pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())],
                names=["size", "place", "value"])

    added = xs.mapInArrow(run, f"size bigint, place bigint, value {kind}").groupBy("size", "place").agg(
        F.sum("value").cast(kind).alias("value"))
    found: dict[int, list] = {}
    for size, _, value in sorted(added.collect(), key=lambda r: (r["size"], r["place"])):
        found.setdefault(size, []).append(int(value) if isinstance(value, Decimal) else value)
    return {size: np.array(values, object if kind.startswith("decimal") else float) for size, values in found.items()}


def products(y: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns of whole numbers, exact."""
    peak = int(np.abs(y).max(initial=1)) ** 2
    step = 2 ** 53 // max(peak, 1)
    if step < 1:
        wide = y.astype(object)
        return (wide.T @ wide).ravel()
    parts = (y[i:i + step].astype(float) for i in range(0, len(y), step))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts).ravel()


def extended(whole: np.ndarray, over: int) -> np.ndarray:
    """Whole numbers of any size divided by one, in extended precision."""
    high = np.array([float(v) for v in whole.ravel()])
    low = np.array([float(v - int(h)) for v, h in zip(whole.ravel(), high)])
    return ((high.astype(np.longdouble) + low) / np.longdouble(over)).reshape(whole.shape)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors in its columns."""
    d, unit = len(matrix), np.eye(len(matrix), dtype=np.longdouble)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(d), np.eye(d)
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = np.sqrt((a * a).sum())
    for _ in range(ROUNDS):
        skew, turned = unit - x.T @ x, x.T @ a @ x
        skew, turned = (skew + skew.T) / 2, (turned + turned.T) / 2  # rounding must not pass for rotation
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        skew, turned = skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        off = turned - np.diag(values)
        unsure = 2 * (np.sqrt((off * off).sum()) + norm * np.sqrt((skew * skew).sum()))
        if unsure <= 8 * d * np.finfo(np.longdouble).eps * norm:
            break
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= unsure
        x = x + x @ np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, gaps))
        ends = [0, *(np.flatnonzero(values[:-1] - values[1:] > unsure) + 1), d]
        for low, high in zip(ends, ends[1:]):
            if high - low > 1:
                x[:, low:high] = x[:, low:high] @ cluster_turn(a, x[:, low:high], values[low:high].mean())
    x = x / np.sqrt((x * x).sum(axis=0))
    return (values * scale).astype(float), x.astype(float)


def cluster_turn(a: np.ndarray, x: np.ndarray, middle: float) -> np.ndarray:
    """The rotation that tells close eigenvalues apart: without their common part, single precision is enough."""
    inner = x.T @ (a @ x - middle * x)
    size = np.abs(inner).max()
    turn = np.linalg.eigh((inner / (size or 1)).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(3):  # exactly orthogonal, or the others' precision would suffer
        turn = turn @ (3 * np.eye(len(turn), dtype=np.longdouble) - turn.T @ turn) / 2
    return turn


def fit_whiteners(distinct: DataFrame, components: int) -> dict[int, Whitener]:
    """One whitener for each vector length, from all vectors in the column ``x``."""
    fitted = {}
    first = totals(distinct, lambda x: np.array([len(x), *x.sum(axis=0).tolist()], object), "decimal(38,0)")
    centres = {size: np.array([round(int(s) / int(v[0])) for s in v[1:]], np.int64) for size, v in first.items()}
    second = totals(distinct, lambda x: products(x - centres[x.shape[1]]), "decimal(38,0)")
    for size, (n, *sums) in first.items():
        sums = np.array(sums, object)
        rest = sums - n * centres[size].astype(object)
        covariance = extended(n * second[size].reshape(size, size) - np.outer(rest, rest), n * n)
        values, axes = eigen(covariance)
        total = float(np.trace(covariance))
        varied = [i for i in range(min(components, size)) if values[i] > 1e-14 * total]
        fitted[size] = Whitener(n, sums, centres[size], extended(rest, n).astype(float),
                                axes[:, varied] / np.sqrt(values[varied]), values[varied] / (total or 1.0))

    def spread(x: np.ndarray) -> np.ndarray:
        w = fitted[x.shape[1]].components(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    for size, sums in totals(distinct, spread, "double").items():
        k = fitted[size].axes.shape[1]
        mean = sums[:k] / fitted[size].n
        found = sums[k:].reshape(k, k) / fitted[size].n - np.outer(mean, mean)
        fitted[size].identity_error = float(np.abs(found - np.eye(k)).max(initial=0))
    return fitted


def whiten(vectors: DataFrame, components: int = 16, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``n, deviation, whitened, explained, identity_error`` for every vector.

    ``whitened`` holds at most ``components`` values, by falling variance, and
    ``explained`` each one's share of it.  The whitener is fitted on every
    distinct vector once: ``n`` of them, from whose mean the vector is
    ``deviation / n**2`` away (squared, in units of the fit; null if it takes
    over 63 bits).  ``identity_error`` is how far the covariance of the whitened
    vectors is from the identity at most.

    Vectors that are null or hold null or non-finite entries (or entries of
    2**40 and more) are left out.  Vectors of different lengths are whitened
    apart.  Components without variance are left out, so an empty vector, or one
    that has no other beside it, gets an empty list.  Repeated rows stay.  New
    columns replace kept ones of the same name.
    """
    fields = T.StructType([
        T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
        T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("explained", T.ArrayType(T.DoubleType())),
        T.StructField("identity_error", T.DoubleType())])
    new = {f.name for f in fields}
    keep = [c for c in (vectors.columns if keep is None else keep) if c.lower() not in new]
    rows = vectors.select(*[F.col(f"`{c}`") for c in keep], lattice(F.col(f"`{vector}`")).alias("__x")).where("__x is not null")
    distinct = written(rows.select("__x").distinct(), "distinct-vectors")
    fitted = fit_whiteners(distinct, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            xs = batch.column(len(keep))
            found: list[tuple] = [(0, 0, [], [], 0.0)] * len(xs)
            for at, x in by_length(xs):
                one = fitted[x.shape[1]]
                shares = one.explained.tolist()
                for i, far, values in zip(at, one.deviations(x), one.components(x).tolist()):
                    found[i] = (one.n, far, values, shares, one.identity_error)
            made = [pa.array(values, kind) for values, kind in zip(
                zip(*found), [pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()])]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + made, names=keep + fields.names)

    return rows.mapInArrow(run, T.StructType([rows.schema[c] for c in keep] + list(fields)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's whitened components, one row for each."""
    found = whiten(load(spark, data_dir, "embeddings"), keep=["vec_id"])
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return each.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
                       F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error")
