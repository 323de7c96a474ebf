"""Removing passages that repeat anywhere in a corpus, by suffix sorting.

Every stretch of ``length`` bytes that starts in more than one place is
removed wherever it stands.  Suffixes that share so long a prefix are neighbours
in suffix order, so the work is to sort suffixes and compare neighbours.  Three
steps keep that distributed and small:

1. Each stretch names an anchor, the least hash among the short runs of bytes
   in it.  Equal stretches have equal anchors, so a stretch whose anchor occurs
   once in the corpus is unique.  Stretches in a row with the same anchor form
   a segment, the unit that travels between tasks.
2. Segments that are equal as a whole repeat as a whole.
3. What remains are different segments with the same anchor, mostly where a
   repeated passage begins or ends.  Spark brings those of an anchor together,
   and the difference-cover algorithm sorts their suffixes: triples at two of
   three positions are sorted and named, recursion sorts the names, the other
   suffixes are merged in, and neighbours are compared over ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import pieces, with_text_columns
from honeyflow.session import written
from honeyflow.sources.tables import load

LENGTH = 200  # bytes of a stretch that may not repeat
ANCHOR = 48  # bytes of the runs that serve as anchors
SORTED_AT_ONCE = 1_000_000  # bytes of segments from which on a suffix array takes no further anchor
LARGE_GROUP = 1_000_000  # bytes of an anchor's segments beyond which they are matched by hashes instead

MULTIPLIER = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, built from runs of powers of two."""
    part, width, power, total, done = data.astype(np.uint64) + np.uint64(1), 1, MULTIPLIER, None, 0
    while True:
        if size & width:
            n = len(data) - done - width + 1
            total = part if total is None else total[:n] * np.uint64(power) + part[done:done + n]
            done += width
        if done == size:
            break
        n = len(data) - 2 * width + 1
        part, power, width = part[:n] * np.uint64(power) + part[width:width + n], power * power % 2 ** 64, 2 * width
    for _ in range(2):
        total = (total ^ total >> np.uint64(32)) * MIXER
    return total ^ total >> np.uint64(32)


def window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(whole: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, start and number of stretches of each segment, and whether its anchor may occur in it twice."""
    window = length - anchor + 1
    hashes = run_hashes(np.frombuffer(whole, np.uint8), anchor)
    least = window_least(hashes, window)
    begin = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # A run is an anchor if it equals the greatest of the least hashes of the stretches that hold it.
    edge = np.zeros(window - 1, np.uint64)
    anchors = hashes[hashes == ~window_least(~np.concatenate([edge, least, edge]), window)]
    again = anchors[1:][anchors[1:] == anchors[:-1]]
    values = least[begin]
    return values, begin, np.diff(np.append(begin, len(least))), np.isin(values, again) if len(again) else np.zeros(len(begin), bool)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` (integers from 1) in order, by the difference-cover algorithm.

    Names and ranks share 64-bit sort keys, so ``text`` may have 2**21 - 4
    elements and values up to that.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([text, np.zeros(3, np.int64)])
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = padded[sample] << 42 | padded[sample + 1] << 21 | padded[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    ordered = sample[np.argsort(names) if len(distinct) == len(sample) else suffix_array(names + 1)]
    rank = np.zeros(n + 3, np.int64)
    rank[ordered] = np.arange(1, len(ordered) + 1)

    ordered = ordered[ordered < n]
    pair = lambda at: padded[at] << 21 | rank[at + 1]
    triple = lambda at: padded[at] << 42 | padded[at + 1] << 21 | rank[at + 2]
    others = np.arange(0, n, 3)
    others = others[np.argsort(pair(others))]
    place = (np.arange(len(others)) + np.searchsorted(pair(ordered[ordered % 3 == 1]), pair(others))
             + np.searchsorted(triple(ordered[ordered % 3 == 2]), triple(others)))
    merged, free = np.empty(n, np.int64), np.ones(n, bool)
    merged[place], free[place] = others, False
    merged[free] = ordered
    return merged


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``valid`` positions start a stretch that also starts at another one."""
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[valid[order]]
    words = data.astype(np.uint64)
    for width in (1, 2, 4):  # eight bytes from each position on
        words = words[:-width] | words[width:] << np.uint64(8 * width)
    same = np.arange(len(order) - 1)
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    found = np.zeros(len(data), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs that stretches from sorted ``starts`` cover."""
    new = np.flatnonzero(starts[1:] > starts[:-1] + length) + 1
    return starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [len(starts) - 1]])] + length


def find_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, large_group: int = LARGE_GROUP) -> DataFrame:
    """``(id, size, begin, end)``: stretches to remove of the texts ``docs(id, data)``.

    ``id`` names a row together with the text's ``size``; runs may overlap.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            rows = []
            for name, whole in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if len(whole) < length:
                    continue
                values, begin, count, again = segments(whole, length, anchor)
                ends = (begin + count + length - 1).tolist()
                hashes = [xxhash.xxh3_64_intdigest(whole[b:e]) for b, e in zip(begin.tolist(), ends)]
                rows.append((values.view(np.int64), np.array(hashes, np.uint64).view(np.int64), np.full(len(begin), name),
                             np.full(len(begin), len(whole)), begin, count, again))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], schema.names)

    schema = T._parse_datatype_string("anchor bigint, segment bigint, id bigint, size bigint, begin bigint, "
                                      "count bigint, again boolean")
    located = written(docs.select("id", "data").mapInArrow(locate, schema), "segments")
    repeated = located.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    candidates = written(located.join(repeated.select("anchor"), "anchor"), "repeated-anchors")
    distinct = written(candidates.groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.max("again").alias("again"),
        F.min(F.struct("id", "size", "begin", "count")).alias("at")), "distinct-segments")

    whole = candidates.join(distinct.where("n > 1").select("anchor", "segment"), ["anchor", "segment"]).select(
        "id", "size", "begin", (F.col("begin") + F.col("count") + (length - 1)).alias("end"))

    groups = distinct.groupBy("anchor").agg(
        F.count("*").alias("segments"), F.max("again").alias("any_again"), F.min("n").alias("least"),
        F.sum(F.col("at.count") + (length - 1)).alias("bytes")).where("least = 1 and (segments > 1 or any_again)")
    wanted = distinct.join(groups.select("anchor", "bytes"), "anchor").select(
        "anchor", (F.col("n") == 1).alias("alone"), "at.*",
        (F.col("bytes") > large_group).alias("large"))
    read = written(wanted.join(docs.withColumn("size", F.octet_length("data").cast("bigint")), ["id", "size"]).select(
        "large", "anchor", "alone", "id", "size", "begin", "count",
        F.substring("data", F.col("begin").cast("int") + 1, (F.col("count") + (length - 1)).cast("int")).alias("data")),
        "segment-texts")
    small = read.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    sorted_ = small.mapInArrow(lambda batches: _sort_groups(batches, length), "id bigint, size bigint, begin bigint, end bigint")
    return whole.unionByName(sorted_).unionByName(_match_large(read.where("large").drop("large"), length))


def _sort_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffix-sort the segments of some anchors at a time; an anchor's segments stay together."""
    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if size >= SORTED_AT_ONCE and row[0] != last:
                yield _repeats_in(held, length)
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[-1]), row[0]
    if held:
        yield _repeats_in(held, length)


def _repeats_in(rows: list[tuple], length: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(r[-1] for r in rows), np.uint8)
    ends = np.cumsum([len(r[-1]) for r in rows])
    valid = np.zeros(len(data), bool)
    for row, end in zip(rows, ends):
        valid[end - len(row[-1]):end - length + 1] = True
    found = repeated_starts(data, valid, length)
    out = []
    for (_, alone, name, size, begin, _, text), end in zip(rows, ends):
        if alone and len(starts := np.flatnonzero(found[end - len(text):end])):
            low, high = covered(starts + begin, length)
            out.append((np.full(len(low), name), np.full(len(low), size), low, high))
    columns = zip(*out) if out else [[np.zeros(0, np.int64)]] * 4
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["id", "size", "begin", "end"])


def _match_large(rows: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many segments: stretches meet by a 128-bit hash, counted before the shuffle."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, 1 << 16):
            for _, alone, name, size, begin, count, data in zip(*[c.to_pylist() for c in part.columns]):
                for at in range(0, count, 50_000):
                    n = min(50_000, count - at)
                    digests = [xxhash.xxh3_128_digest(data[i:i + length]) for i in range(at, at + n)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests, pa.binary()), pa.array([alone] * n), pa.array(np.full(n, name)),
                         pa.array(np.full(n, size)), pa.array(np.arange(begin + at, begin + at + n))], names)

    names = ["stretch", "alone", "id", "size", "begin"]
    stretches = rows.mapInArrow(hashed, "stretch binary, alone boolean, id bigint, size bigint, begin bigint")
    often = stretches.groupBy("stretch").count().where("count > 1").select("stretch")
    return stretches.where("alone").join(often, "stretch").select(
        "id", "size", "begin", (F.col("begin") + length).alias("end"))


def without_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id",
                    keep: list[str] | None = None, as_text: bool = False, **options) -> DataFrame:
    """Remove from every text each byte that a repeated stretch of ``length`` bytes covers.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``, or with ``as_text`` the ``kept_text``, which leaves out
    characters that a cut has split.  A stretch repeats if it starts anywhere else in ``docs``,
    in the same text too; texts are compared as they came in, and matches never
    run from one text into the next.  Null is empty, and texts shorter than
    ``length`` stay whole.  Repeated rows stay, as repeats of each other;
    existing columns of these names are replaced.
    """
    kept_name = "kept_text" if as_text else "kept_bytes"
    new = ["n_bytes", "n_removed", "n_spans", kept_name]
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    data = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    found = find_repeats(docs.select(F.xxhash64(key, text).alias("id"), data.alias("data")), length, **options)
    cuts = found.groupBy("id", "size").agg(F.collect_set(F.col("begin") * 2 ** 31 + (F.col("end") - F.col("begin"))).alias("__cuts"))
    rows = docs.select(*[F.col(f"`{c}`") for c in names], data.alias("__data"), F.xxhash64(key, text).alias("__id"))
    joined = rows.join(cuts, (F.col("__id") == F.col("id")) & (F.octet_length("__data") == F.col("size")), "left")

    def remove(texts: list[bytes], cuts: list[list[int] | None]) -> list:
        counts, left = [], []
        for whole, packed in zip(texts, cuts):
            kept, removed, spans, at = [], 0, 0, 0
            for begin, size in sorted(divmod(x, 2 ** 31) for x in packed or ()):
                if begin > at or not spans:
                    kept.append(whole[at:begin])
                    spans, at = spans + 1, begin
                removed += max(0, begin + size - at)
                at = max(at, begin + size)
            counts.append((len(whole), removed, spans))
            rest = b"".join([*kept, whole[at:]])
            left.append(rest.decode("utf-8", "ignore") if as_text else rest)
        return [*(np.array(counts, np.int64).reshape(-1, 3).T), pa.array(left, pa.string() if as_text else pa.binary())]

    fields = T._parse_datatype_string("n_bytes bigint, n_removed bigint, n_spans bigint, "
                                      f"{kept_name} {'string' if as_text else 'binary'}")
    return with_text_columns(joined, "__data", names, fields, remove, also=("__cuts",))


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what remains."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, keep=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
