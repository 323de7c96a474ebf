"""Working through whole texts in Arrow batches, and counting words.

Texts travel as their UTF-8 bytes: splitting and lower-casing bytes touches
ASCII only, which is what the word rules here ask for, and needs no decoding.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 4 << 20  # text handled at once, which bounds a task's memory
WORDS_HELD = 200_000  # distinct words a task counts before it hands them on


def with_text_columns(df: DataFrame, text: str, keep: list[str], fields: T.StructType,
                      compute: Callable[..., list], also: tuple[str, ...] = (),
                      piece: int = PIECE_BYTES) -> DataFrame:
    """``keep`` columns of ``df`` plus ``fields``, computed from each row's whole text.

    ``compute`` takes a list of texts as bytes (null is empty), then a list of
    the values of each column in ``also``, and returns one array per field.
    A new field replaces a kept column of the same name.
    One row comes out for each row that goes in.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    source = df.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"`{c}`").alias(f"__{c}") for c in also],
                       F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("__text"))
    schema = T.StructType([source.schema[c] for c in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, piece):
            made = compute(part.column(part.num_columns - 1).to_pylist(),
                           *[part.column(len(keep) + i).to_pylist() for i in range(len(also))])
            yield pa.RecordBatch.from_arrays(
                part.columns[:len(keep)] + [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x)
                                     for x in made], names=schema.names)

    return source.mapInArrow(run, schema)


def pieces(batches: Iterable[pa.RecordBatch], most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches whose last column is text into slices of about ``most`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.num_columns - 1)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            held += size
            if held >= most:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < len(sizes):
            yield batch.slice(start)


def short_name(word: bytes, longest: int) -> bytes:
    """The word itself, or a line break and a digest if it has over ``longest`` bytes; no word has a line break."""
    return word if len(word) <= longest else b"\n" + hashlib.blake2b(word, digest_size=16).digest()


def word_counts(df: DataFrame, text: str, by: str | None = None, end: bool = False, longest: int = 2 ** 31,
                extra: Callable[[bytes], dict[bytes, int]] | None = None) -> DataFrame:
    """``(by, word, n)``: how often each word occurs in all of ``df``.

    Words are runs without ASCII white space, A-Z lower-cased, as bytes.  With
    ``end`` every text adds one empty word; words of over ``longest`` bytes go by
    their ``short_name``; ``extra`` may add further counts.
    Tasks count before the shuffle, so a frequent word travels once per task.
    """
    source = df.select((F.col(f"`{by}`") if by else F.lit(None)).cast("string").alias("by"),
                       F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, Counter] = {}
        for part in pieces(batches):
            for group, whole in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                counter = held.setdefault(group, Counter())
                counter.update(whole.lower().split())
                if end:
                    counter[b""] += 1
                if extra:
                    counter.update(extra(whole))
            if sum(map(len, held.values())) > WORDS_HELD:
                yield from _counted(held, longest)
                held = {}
        yield from _counted(held, longest)

    partial = source.mapInArrow(run, "by string, word binary, n bigint")
    return partial.groupBy("by", "word").agg(F.sum("n").alias("n"))


def _counted(held: dict[str | None, Counter], longest: int) -> Iterator[pa.RecordBatch]:
    for group, counter in held.items():
        words, counts = [short_name(w, longest) for w in counter], list(counter.values())
        for i in range(0, len(words), 50_000):
            part = words[i:i + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(part), pa.string()), pa.array(part, pa.binary()),
                 pa.array(counts[i:i + 50_000], pa.int64())], names=["by", "word", "n"])
