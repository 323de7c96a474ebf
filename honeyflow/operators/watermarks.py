"""What a watermark delay costs: events that come too late for their window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000  # microseconds


def late_events(events: DataFrame, delays: list[int], window_minutes: int = 5) -> DataFrame:
    """Dropped events and windows that lose some, by ``source_type`` and delay in minutes.

    Replays ``events`` (``source_type``, ``timestamp``, ``ingest_time``) in order
    of arrival.  Each event meets the greatest timestamp of all that arrived
    before it, less the delay, and is dropped if its window had ended by then.
    The greatest timestamp runs within a minute of arrival and starts from that
    of all earlier minutes, so the replay is spread over many tasks.
    """
    width, time, arrived = window_minutes * MINUTE, F.unix_micros("timestamp"), F.unix_micros("ingest_time")
    groups = events.select("source_type", arrived.alias("arrived"), time.alias("time"),
                           (time - F.pmod(time, F.lit(width)) + width).alias("window_end")) \
        .groupBy("source_type", "arrived", "window_end").agg(F.count("*").alias("events"), F.max("time").alias("latest")) \
        .withColumn("minute", F.expr(f"arrived div {MINUTE}"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = groups.groupBy("minute").agg(F.max("latest").alias("latest")) \
        .select("minute", F.max("latest").over(earlier).alias("before"))
    within = Window.partitionBy("minute").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    met = groups.withColumn("seen", F.max("latest").over(within)).join(minutes, "minute") \
        .withColumn("seen", F.greatest("seen", "before"))  # null where nothing had arrived

    late = lambda delay: F.coalesce(F.col("window_end") <= F.col("seen") - delay * MINUTE, F.lit(False))
    lost = met.groupBy("source_type", "window_end").agg(
        F.sum("events").alias("events"),
        F.array(*[F.struct(F.lit(d).alias("delay_minutes"), F.sum(F.when(late(d), F.col("events")).otherwise(0)).alias("dropped"))
                  for d in delays]).alias("lost"))
    return lost.select("source_type", "events", F.inline("lost")).groupBy("source_type", "delay_minutes").agg(
        F.sum("events").alias("event_count"), F.sum("dropped").alias("dropped_events"),
        F.count_if(F.col("dropped") > 0).alias("incomplete_windows"))
