"""Range lookups: address blocks, CIDR rules and subnets as equi-joins.

A join on ``key BETWEEN lo AND hi`` alone is a nested loop in Spark.  These
helpers first turn a table of possibly overlapping ranges into disjoint
pieces, each owned by the range that wins under a caller-given order, and cut
the pieces at fixed bucket boundaries (a /16 for IPv4).  The event side then
joins on ``(bucket, key BETWEEN lo AND hi)``: an equi-join on the bucket with
at most one match per event, so no shuffle is needed afterwards to pick a
winner and the event side stays stateless for streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are joined
# with a shuffle on the bucket (AQE splits hot buckets).
BROADCAST_ROWS = 2_000_000


def disjoint_ranges(ranges: DataFrame, lo: str, hi: str, order: list[Column],
                    payload: list[str], bucket_bits: int = 16) -> DataFrame:
    """Resolve inclusive ``[lo, hi]`` ranges into disjoint, bucketed pieces.

    Returns ``(bucket, lo, hi, *payload)``; every point covered by some range
    lies in exactly one piece, owned by the first covering range under
    ``order``.  Work is partitioned by bucket, so no step sees the whole table.
    """
    width = 1 << bucket_bits
    clean = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()
                         & (F.col(lo) <= F.col(hi)))
    ranked = clean.select(
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload])
    pieces = ranked.withColumn(
        "bucket", F.explode(F.sequence(F.shiftright("_lo", bucket_bits),
                                       F.shiftright("_hi", bucket_bits)))
    ).withColumn("_plo", F.greatest("_lo", F.col("bucket") * width)) \
     .withColumn("_phi", F.least("_hi", (F.col("bucket") + 1) * width - 1))

    # Elementary intervals: between consecutive boundaries within a bucket.
    bounds = pieces.select("bucket", F.col("_plo").alias("p")).unionByName(
        pieces.select("bucket", (F.col("_phi") + 1).alias("p"))).distinct()
    w = Window.partitionBy("bucket").orderBy("p")
    elems = bounds.withColumn("_next", F.lead("p").over(w)) \
        .where(F.col("_next").isNotNull()) \
        .select("bucket", F.col("p").alias("e_lo"), (F.col("_next") - 1).alias("e_hi"))

    cover = elems.join(pieces, on="bucket") \
        .where((F.col("_plo") <= F.col("e_lo")) & (F.col("e_hi") <= F.col("_phi")))
    pick = Window.partitionBy("bucket", "e_lo").orderBy(
        *[F.col(f"_o{i}").asc_nulls_last() for i in range(len(order))], "_lo", "_hi")
    return cover.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1") \
        .select("bucket", F.col("e_lo").alias("lo"), F.col("e_hi").alias("hi"), *payload)


def pieces_bound(ranges: DataFrame, lo: str, hi: str, bucket_bits: int = 16) -> int:
    """An upper bound on the rows ``disjoint_ranges`` returns, from one aggregate.

    Every range is cut into one piece per bucket it spans, and each piece adds
    at most two interval boundaries, so twice the number of (range, bucket)
    pairs bounds the disjoint pieces.
    """
    spans = F.shiftright(F.col(hi), bucket_bits) - F.shiftright(F.col(lo), bucket_bits) + 1
    total = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi))) \
        .agg(F.coalesce(F.sum(spans), F.lit(0))).first()[0]
    return 2 * int(total)


def lookup_join(df: DataFrame, key: Column, table: DataFrame, rows_bound: int,
                bucket_bits: int = 16) -> DataFrame:
    """Left-join each row of ``df`` to the disjoint piece containing ``key``.

    ``rows_bound`` bounds the size of ``table`` (see ``pieces_bound``); the
    pieces are broadcast only when it is at most ``BROADCAST_ROWS``, and
    otherwise joined with a shuffle on the bucket.
    """
    side = F.broadcast(table) if rows_bound <= BROADCAST_ROWS else table
    probe = df.withColumn("_key", key) \
        .withColumn("_bucket", F.shiftright(F.col("_key"), bucket_bits))
    joined = probe.join(
        side, on=(F.col("_bucket") == side["bucket"])
        & (F.col("_key") >= side["lo"]) & (F.col("_key") <= side["hi"]), how="left")
    return joined.drop("_key", "_bucket", "bucket", "lo", "hi")
