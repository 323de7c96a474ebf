"""Summaries, time-series points, continuous rollups and retention.

All rollups are hash aggregations with partial (map-side) aggregation; the
summary keeps ``risk_sum`` and ``risk_n`` beside the mean so that partial
summaries of any split of the input merge into exact results.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.severity import is_threat

SUMMARY_KEYS = ["date", "hour", "source_type", "event_type", "severity", "source_ip",
                "destination_ip", "country"]
SUMMARY_COLUMNS = SUMMARY_KEYS + ["event_count", "unique_sources", "risk_score", "risk_sum",
                                  "risk_n"]


def summary_partials(events: DataFrame) -> DataFrame:
    """Per hourly group: ``event_count``, ``risk_sum``, ``risk_n`` (mergeable partials)."""
    return events.groupBy(
        F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"),
        "source_type", "event_type", "severity", "source_ip", "destination_ip", "country"
    ).agg(F.count(F.lit(1)).alias("event_count"),
          F.coalesce(F.sum("risk_score"), F.lit(0.0)).alias("risk_sum"),
          F.count("risk_score").alias("risk_n"))


def finish_summary(partials: DataFrame) -> DataFrame:
    """Merge partials per summary group and derive ``unique_sources`` and the mean risk.

    ``source_ip`` is a grouping key, so the distinct count is 0 or 1.
    """
    merged = partials.groupBy(*SUMMARY_KEYS).agg(
        F.sum("event_count").alias("event_count"), F.sum("risk_sum").alias("risk_sum"),
        F.sum("risk_n").alias("risk_n"))
    return merged.select(
        *SUMMARY_KEYS, "event_count",
        F.when(F.col("source_ip").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        .alias("unique_sources"),
        F.when(F.col("risk_n") > 0, F.col("risk_sum") / F.col("risk_n")).alias("risk_score"),
        "risk_sum", "risk_n")


def events_summary(events: DataFrame) -> DataFrame:
    """The hourly event summary by source type, event type, severity, addresses, country."""
    p = summary_partials(events)
    return p.select(
        *SUMMARY_KEYS, "event_count",
        F.when(F.col("source_ip").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        .alias("unique_sources"),
        F.when(F.col("risk_n") > 0, F.col("risk_sum") / F.col("risk_n")).alias("risk_score"),
        "risk_sum", "risk_n")


def merge_summary(summary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Recombine summary rows at a coarser grain (default: date, source_type, country).

    Counts and risk sums add up; distinct sources are recounted from the
    ``source_ip`` of the rows, so they are true distinct counts.
    """
    keys = keys or ["date", "source_type", "country"]
    return summary.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.count_distinct("source_ip").alias("unique_sources"),
        F.sum("risk_sum").alias("_rs"), F.sum("risk_n").alias("_rn")
    ).select(*keys, "event_count", "unique_sources",
             F.when(F.col("_rn") > 0, F.col("_rs") / F.col("_rn")).alias("risk_score"))


def event_points(events: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Event counts per epoch-aligned bucket, source type and severity."""
    return events.groupBy(F.window("timestamp", bucket).start.alias("time"),
                          "source_type", "severity") \
        .agg(F.count(F.lit(1)).alias("event_count"))


def threat_points(events: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Counts and mean risk of threats (medium or above) per bucket, type and source."""
    return events.where(is_threat(F.col("severity"))) \
        .groupBy(F.window("timestamp", bucket).start.alias("time"),
                 F.col("event_type").alias("threat_type"), F.col("source_type").alias("source")) \
        .agg(F.count(F.lit(1)).alias("threat_count"), F.avg("risk_score").alias("risk_score"))


def hourly_events(points: DataFrame) -> DataFrame:
    """Hourly mean and maximum of the per-minute counts (empty minutes are absent)."""
    return points.groupBy(F.window("time", "1 hour").start.alias("time"), "source_type", "severity") \
        .agg(F.avg("event_count").alias("mean_events"), F.max("event_count").alias("max_events"))


def daily_threats(points: DataFrame) -> DataFrame:
    """Daily total threats and the mean of the points' risk (each point weighs one)."""
    return points.groupBy(F.window("time", "1 day").start.alias("time"), "threat_type", "source") \
        .agg(F.sum("threat_count").alias("total_threats"), F.avg("risk_score").alias("avg_risk"))


# Retention policies: how long each store keeps points.
RETENTION = {"hot": timedelta(days=90), "warm": timedelta(days=365), "cold": timedelta(days=2555)}


SKETCH_BITS = 14  # a sketch of 2**14 registers is 0.8 % off on average


def source_sketches(events: DataFrame) -> DataFrame:
    """Event counts and a mergeable sketch of the distinct source addresses, by hour and source type."""
    address = F.when(F.col("source_ip").isNotNull(), F.xxhash64("source_ip"))
    return events.groupBy(F.date_trunc("hour", "timestamp").alias("time"), "source_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.hll_sketch_agg(address, SKETCH_BITS).alias("sources"))


def merge_sketches(partials: DataFrame, keys: list) -> DataFrame:
    """Exact event counts and about how many distinct sources there are at a coarser grain, from the sketches alone."""
    return partials.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).cast("double").alias("approx_unique"))
