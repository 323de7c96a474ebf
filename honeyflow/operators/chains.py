"""Attack chains: per-address sessions of events separated by long gaps.

A chain is a maximal run of one address's events in time order in which
each gap is under the session gap.  Finding chain starts needs each event's
predecessor, which a window over the whole address would compute in one task
per address.  Here the window runs per ``(address, day)``; the first event of
a day looks up the address's last event on earlier days from a per-day
summary (one row per address and day), and events that continue a chain from
an earlier day take its start from the same summary.  The final grouping is
per chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.severity import rank_name, severity_rank

MICROS = 1_000_000
CHAIN_COLUMNS = ["chain_id", "timestamp", "source_ip", "attack_sequence", "techniques",
                 "severity", "duration_minutes", "affected_assets"]


def chain_starts(events: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Add ``chain_start`` (time of the chain's first event) to every event with an address."""
    gap = gap_s * MICROS
    ev = events.where(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()) \
        .withColumn("day", F.to_date("timestamp")).withColumn("us", F.unix_micros("timestamp"))

    days = ev.groupBy("source_ip", "day").agg(F.max("us").alias("day_last"))
    by_day = Window.partitionBy("source_ip").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))

    in_day = Window.partitionBy("source_ip", "day").orderBy("us", "event_key")
    prev = F.lag("us").over(in_day)
    flagged = ev.join(days.select("source_ip", "day", "prev_day_last"), ["source_ip", "day"]) \
        .withColumn("_prev", F.coalesce(prev, F.col("prev_day_last")))
    flagged = flagged.withColumn(
        "is_start", F.col("_prev").isNull() | (F.col("us") - F.col("_prev") >= gap))
    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn(
        "_start_in_day", F.max(F.when(F.col("is_start"), F.col("us"))).over(running))

    # Chains continuing from earlier days: the last start on any earlier day.
    last_start = flagged.groupBy("source_ip", "day").agg(
        F.max(F.when(F.col("is_start"), F.col("us"))).alias("day_start"))
    carry = last_start.withColumn(
        "carry", F.last("day_start", ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding, -1))).select("source_ip", "day", "carry")
    return flagged.join(carry, ["source_ip", "day"]).withColumn(
        "chain_start", F.coalesce(F.col("_start_in_day"), F.col("carry"))) \
        .drop("_prev", "_start_in_day", "carry", "prev_day_last", "is_start")


def attack_chains(events: DataFrame, technique_map: DataFrame, gap_s: int = 1800) -> DataFrame:
    """One row per chain: ordered event types, techniques, assets, top severity, duration."""
    starts = chain_starts(events, gap_s)
    sessions = starts.groupBy("source_ip", "chain_start").agg(
        F.collect_list(F.struct("us", "event_key", "event_type")).alias("_seq"),
        F.collect_set("destination_ip").alias("_assets"),
        F.max(severity_rank(F.col("severity"))).alias("_rank"),
        F.collect_set("event_type").alias("_types"),
        F.max("us").alias("_last"))
    return finish_chains(sessions, technique_map)


def finish_chains(sessions: DataFrame, technique_map: DataFrame) -> DataFrame:
    """Chain rows from per-session aggregates.

    ``sessions`` holds ``source_ip, chain_start`` (microseconds), ``_seq``
    (``us, event_key, event_type`` structs), ``_assets``, ``_rank``,
    ``_types`` and ``_last``.  Techniques come from the distinct event types
    of each chain joined to the technique map, not from every event.
    """
    techniques = sessions.select("source_ip", "chain_start", F.explode("_types").alias("event_type")) \
        .join(technique_map.where(F.col("technique_id").isNotNull())
              .select("event_type", "technique_id"), "event_type") \
        .groupBy("source_ip", "chain_start") \
        .agg(F.array_sort(F.collect_set("technique_id")).alias("techniques"))
    out = sessions.join(techniques, ["source_ip", "chain_start"], "left")
    ordered = F.array_sort(F.col("_seq"))
    return out.select(
        F.sha2(F.concat_ws("|", "source_ip", F.col("chain_start").cast("string")), 256)
        .alias("chain_id"),
        F.timestamp_micros("chain_start").alias("timestamp"), "source_ip",
        F.filter(F.transform(ordered, lambda s: s["event_type"]), lambda t: t.isNotNull())
        .alias("attack_sequence"),
        F.coalesce("techniques", F.array().cast("array<string>")).alias("techniques"),
        rank_name(F.col("_rank")).alias("severity"),
        F.floor((F.col("_last") - F.col("chain_start")) / (60 * MICROS)).cast("bigint")
        .alias("duration_minutes"),
        F.array_sort(F.col("_assets")).alias("affected_assets"))
