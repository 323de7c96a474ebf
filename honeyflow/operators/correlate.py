"""Burst correlation: sources with many events in a tumbling window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BURST_COLUMNS = ["window_start", "window_end", "source_ip", "event_count",
                 "severity_levels", "attack_types"]


def sorted_list_text(values: Column) -> Column:
    """Distinct values sorted by code point and joined with ','; null when empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ","))


def correlate_bursts(events: DataFrame, time_col: str = "timestamp", ip_col: str = "source_ip",
                     severity_col: str = "severity", type_col: str = "event_type",
                     window: str = "5 minutes", threshold: int = 10) -> DataFrame:
    """Per epoch-aligned tumbling window and source address, keep counts above ``threshold``.

    Rows with a null address or time are left out.  The aggregation is
    partial per task before the shuffle on ``(window, source_ip)``, so a
    single very busy address reduces to one row per task and one set of
    distinct values, not to all of its events in one task.  Works unchanged on
    a stream with a watermark on ``time_col``.
    """
    grouped = events.where(F.col(ip_col).isNotNull() & F.col(time_col).isNotNull()) \
        .groupBy(F.window(time_col, window).alias("w"), F.col(ip_col).alias("source_ip")) \
        .agg(F.count(F.lit(1)).alias("event_count"),
             F.collect_set(severity_col).alias("_sev"),
             F.collect_set(type_col).alias("_typ"))
    return grouped.where(F.col("event_count") > threshold).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "source_ip", "event_count",
        sorted_list_text(F.col("_sev")).alias("severity_levels"),
        sorted_list_text(F.col("_typ")).alias("attack_types"))
