"""Structured Streaming jobs built from the same operators as the batch jobs.

Windowed jobs aggregate under an event-time watermark in append mode and
emit a window once the watermark passes its end.  Spark drops rows that come
later.  A second, stateless query therefore counts what arrives for each window
or address; where a stored result holds fewer rows than arrived, late rows have
touched it or it is still open, and only that part is computed again.
Partial-aggregate jobs use ``foreachBatch`` and write each micro-batch to its own
folder, so a replay after a restart overwrites instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from honeyflow.functions.severity import is_threat, severity_rank
from honeyflow.operators import rollups as R

MICROS = 1_000_000


def start_parquet(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a streaming result to a Parquet folder with its own checkpoint."""
    w = df.writeStream.outputMode("append").format("parquet") \
        .option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


ARRIVALS = "key string, n bigint"


def count_arrivals(rows: DataFrame, key: Column, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the rows that arrive for each key."""
    return partials_stream(rows, lambda batch: batch.groupBy(key.cast("string").alias("key")).agg(F.count("*").alias("n")),
                           store, checkpoint, available_now)


def lacking(arrived: DataFrame, closed: DataFrame, key: Column) -> DataFrame:
    """Keys for which more rows arrived than the ``n_rows`` of the closed results hold: open ones and those with late rows."""
    held = closed.groupBy(key.cast("string").alias("key")).agg(F.sum("n_rows").alias("held"))
    return arrived.groupBy("key").agg(F.sum("n").alias("n")).join(held, "key", "left") \
        .where(F.coalesce("held", F.lit(0)) < F.col("n")).select("key")


def partials_stream(events: DataFrame, partial: Callable[[DataFrame], DataFrame], store: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append one partial aggregate per micro-batch, idempotent on the batch id, to be merged on read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        found = partial(batch)
        writer = found.write.mode("overwrite")
        (writer.partitionBy("month") if "month" in found.columns else writer).parquet(f"{store.rstrip('/')}/batch_id={batch_id}")

    w = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def summary_partials_stream(events: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Partial hourly summaries by ``yyyyMM`` of their date; ``operators.rollups.finish_summary`` merges them."""
    return partials_stream(events, lambda batch: R.summary_partials(batch).withColumn("month", F.date_format("date", "yyyyMM")),
                           store, checkpoint, available_now)


def hourly_rollup_stream(events: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Minute points and their hourly mean and maximum, emitted when the hour closes."""
    ev = events.withWatermark("timestamp", delay)
    minutes = ev.groupBy(F.window("timestamp", "1 minute").alias("w"), "source_type", "severity") \
        .agg(F.count(F.lit(1)).alias("event_count"))
    hours = minutes.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"),
                            "source_type", "severity") \
        .agg(F.avg("event_count").alias("mean_events"), F.max("event_count").alias("max_events"),
             F.sum("event_count").alias("n_rows"))
    return hours.select(F.col("h.start").alias("time"), "source_type", "severity",
                        "mean_events", "max_events", "n_rows")


def daily_threat_stream(events: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Threat minute points and their daily totals and mean risk, emitted when the day closes."""
    ev = events.withWatermark("timestamp", delay).where(is_threat(F.col("severity")))
    points = ev.groupBy(F.window("timestamp", "1 minute").alias("w"),
                        F.col("event_type").alias("threat_type"), F.col("source_type").alias("source")) \
        .agg(F.count(F.lit(1)).alias("threat_count"), F.avg("risk_score").alias("risk_score"))
    days = points.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), "threat_type", "source") \
        .agg(F.sum("threat_count").alias("total_threats"), F.avg("risk_score").alias("avg_risk"))
    return days.select(F.col("d.start").alias("time"), "threat_type", "source",
                       "total_threats", "avg_risk", F.col("total_threats").alias("n_rows"))


def chain_sessions_stream(events: DataFrame, gap_s: int = 1800, delay: str = "10 minutes") -> DataFrame:
    """Per-address sessions under a watermark; a session closes when time passes its last event plus the gap.

    Spark merges session windows that touch, so the window gap is one
    microsecond short of the chain gap: events exactly one gap apart start a
    new chain.
    """
    gap = f"{gap_s * MICROS - 1} microseconds"
    ev = events.where(F.col("source_ip").isNotNull()).withWatermark("timestamp", delay) \
        .withColumn("us", F.unix_micros("timestamp"))
    return ev.groupBy("source_ip", F.session_window("timestamp", gap).alias("s")).agg(
        F.collect_list(F.struct("us", "event_key", "event_type")).alias("_seq"),
        F.collect_set("destination_ip").alias("_assets"),
        F.max(severity_rank(F.col("severity"))).alias("_rank"),
        F.collect_set("event_type").alias("_types"),
        F.min("us").alias("chain_start"), F.max("us").alias("_last"), F.count("*").alias("n_rows")).drop("s")
