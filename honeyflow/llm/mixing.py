"""Mixing the sources of a corpus to target weights, dealt exactly over output shards.

Every source is cut into blocks of documents by a hash.  A source's target says
how many whole passes over its blocks the mix takes and how far into a further
pass, in permuted order, it goes.  A splitting tree then deals the blocks out:
each node halves its shards and draws, from a multivariate hypergeometric
distribution, how many of its blocks of each source go left.  So every shard
gets an exact quota of disjoint blocks, as if all blocks had been shuffled
together, while only counts pass through the tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from honeyflow.llm.texts import with_text_columns
from honeyflow.session import written
from honeyflow.sources.tables import load

WEIGHT_CYCLE = (5, 2, 1)  # weights of the sources in order of their names, over and over
BLOCK_WORDS = 50_000  # words of a block, as long as a source has no more than BLOCKS of them
BLOCKS = 4096
MOST_BLOCK_WORDS = 2_000_000  # words of a block in the largest sources, which have more blocks
SHARD_WORDS = 20_000_000  # words of an output shard, about 128 MB of text, once there are more than SHARDS
SHARDS = 16


def with_size(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``size``, the number of words between ASCII white space; 0 for null."""
    return with_text_columns(docs, text, keep, T.StructType([T.StructField("size", T.LongType())]),
                             lambda texts: [np.array([len(t.split()) for t in texts], np.int64)])


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: shares of ``total`` times all words by weight.

    Sources in order of their names, null last, have the weights in a cycle.
    No target exceeds ``most`` times its source's size; what is cut off goes to
    the others by weight.  The table has one row for each source.
    """
    everything = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)))
    # In order of limit / weight, sources reach their limits one after the other.
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = sources.withColumn("limit", most * F.col("source_size")).withColumn(
        "level", (total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    free = F.col("limit") > F.col("level") * F.col("weight")
    final = F.min(F.when(free, F.struct((F.col("limit") / F.col("weight")).alias("ratio"), "level"))).over(everything)
    return levels.withColumn("final", final["level"]).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"))


def deal_blocks(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets: one row for each shard.

    Walks the splitting tree; a node's draw depends on the seed and the shards
    below it alone, and shards get as many blocks as each other, give or take one
    for each level.
    """
    dealt = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while nodes:
        low, high, here = nodes.pop()
        if high - low == 1:
            dealt[low] = here
            continue
        middle = (low + high) // 2
        share = round(int(here.sum()) * (middle - low) / (high - low))
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(here, share, method="marginals")
        nodes += [(low, middle, left), (middle, high, here - left)]
    return dealt


def block_of(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.col("blocks"))


def turn_of(key: str, seed: int) -> Column:
    """A document's place within its block, as a hash."""
    return F.xxhash64(F.col(key), F.lit(seed + 1))


def shards_for(sources: DataFrame) -> int:
    """How many shards the mix fills: more of them, not larger ones, as its words grow."""
    words = sources.agg(F.sum("target")).first()[0] or 0
    return max(SHARDS, math.ceil(words / SHARD_WORDS))


def plan_mix(sizes: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = WEIGHT_CYCLE, total: float = 1.5,
             most: float = 2.0, shards: int | None = None, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Which blocks of each source the mix takes, how often, and for which shards.

    ``sizes`` has ``key``, ``source`` and ``size``.  Returns the sources
    (with ``source_size``, ``target``, the number of ``blocks``) and their
    blocks: all documents of a block are taken ``passes`` times, those whose
    turn is at most ``until`` once more, and ``shards`` names a shard for each
    time.  Without a number of ``shards``, ``shards_for`` sets it.
    """
    sources = source_targets(sizes, weights, total, most).withColumns({
        "blocks": F.greatest(F.lit(1), F.least(F.lit(BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS)),
                             F.ceil(F.col("source_size") / MOST_BLOCK_WORDS)).cast("bigint"),
        "passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)})
    sources = written(sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-sources")
    placed = with_source(sizes, sources).withColumn("block", block_of(key, seed))

    order = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit(seed)), "block")
    blocks = placed.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    blocks = blocks.withColumns({
        "place": F.row_number().over(order), "count": F.count("*").over(Window.partitionBy("source")),
        "left": F.col("rest") - F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    blocks = written(blocks, "mix-blocks")

    # In the block where the last pass ends, documents are taken in turn until the target is nearest.
    cut = blocks.where("left > 0 and left < words").select(
        F.col("source").alias("s"), F.col("block").alias("b"), "left")
    inner = Window.partitionBy("s", "b").orderBy("turn")
    until = (placed.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
             .select("s", "b", "left", "size", turn_of(key, seed).alias("turn"))
             .withColumn("sum", F.sum("size").over(inner)).where(F.col("sum") - F.col("size") / 2 <= F.col("left"))
             .groupBy("s", "b").agg(F.max("turn").alias("until")))

    # A source's blocks stand in a row, once for each time they are taken, and every shard gets a stretch of it.
    times = F.col("passes") + (F.col("left") > 0).cast("int")
    quotas = blocks.groupBy("source").agg(F.sum(times).cast("bigint").alias("quota"))
    shards = shards or shards_for(sources)

    def deal(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("source", na_position="last")
        dealt = deal_blocks(table["quota"].to_numpy(), shards, seed)
        shard, source = np.nonzero(dealt)
        ends = dealt.cumsum(axis=0)[shard, source]
        return pd.DataFrame({"s": table["source"].to_numpy()[source], "shard": shard,
                             "start": ends - dealt[shard, source], "end": ends})

    stretches = quotas.withColumn("all", F.lit(True)).groupBy("all").applyInPandas(deal, T.StructType([
        T.StructField("s", sizes.schema["source"].dataType), *[T.StructField(c, T.LongType()) for c in ("shard", "start", "end")]]))
    stretches = stretches.select("s", "shard", F.explode(F.sequence("start", F.col("end") - 1)).alias("position"))
    turns = blocks.where(times > 0).select(
        "source", "block", "place", "count", F.explode(F.sequence(F.lit(0), times.cast("int") - 1)).alias("time"))
    shard_of = turns.join(stretches, turns["source"].eqNullSafe(stretches["s"])
                          & (F.col("position") == F.col("time") * F.col("count") + F.col("place") - 1)) \
        .groupBy(F.col("source").alias("s"), F.col("block").alias("b")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("time", "shard"))), lambda t: t["shard"].cast("int")).alias("shards"))

    same = lambda other: blocks["source"].eqNullSafe(other["s"]) & (blocks["block"] == other["b"])
    taken = blocks.join(until, same(until), "left").drop("s", "b").join(shard_of, same(shard_of), "left")
    whole = F.when(F.col("left") >= F.col("words"), F.lit(2 ** 63 - 1)).otherwise(F.col("until"))
    return sources, written(taken.select(
        "source", "block", "passes", F.when(F.col("left") > 0, whole).alias("until"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), "mix-plan")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows with the table of sources; rows without a source have one of their own."""
    named = sources.withColumnRenamed("source", "__source")
    return rows.join(named, rows["source"].eqNullSafe(named["__source"])).drop("__source")


def take(rows: DataFrame, sources: DataFrame, plan: DataFrame, key: str = "doc_id", seed: int = 3) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards``, one for each time the mix takes the document."""
    placed = with_source(rows, sources.select("source", "source_size", "target", "blocks"))
    placed = placed.withColumn("__block", block_of(key, seed))
    named = plan.select(F.col("source").alias("__source"), "block", "passes", "until", F.col("shards").alias("__shards"))
    times = F.col("passes") + F.coalesce((turn_of(key, seed) <= F.col("until")).cast("int"), F.lit(0))
    return placed.join(named, placed["source"].eqNullSafe(named["__source"]) & (F.col("__block") == F.col("block"))).select(
        *[F.col(f"`{c}`") for c in rows.columns], "source_size", "target",
        F.slice("__shards", F.lit(1), times.cast("int")).alias("shards"))


def mixed(docs: DataFrame, text: str = "text", key: str = "doc_id", shards: int | None = None, seed: int = 3,
          **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, one shard a partition and shuffled within.

    Keeps all columns of ``docs``, whatever their names.  Documents without words
    add nothing to any source and are left out.  Repeated rows are taken alike, and
    null keys and sources count as values of their own.
    """
    sizes = written(with_size(docs, [key, "source"], text), "sizes")
    sources, plan = plan_mix(sizes, key, shards=shards, seed=seed, **options)
    rows = docs.where(F.length(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))) > 0).select(
        key, "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    taken = take(rows, sources, plan, key, seed).select(key, "__row", F.posexplode("shards").alias("time", "shard"))
    return (taken.repartitionById(shards or shards_for(sources), F.col("shard"))
            .sortWithinPartitions(F.xxhash64(key, "time", F.lit(seed))).select("__row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    sizes = written(with_size(load(spark, data_dir, "documents"), ["doc_id", "source"]), "sizes")
    return take(sizes, *plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).cast("bigint").alias("taken"),
        "source", "shards")
