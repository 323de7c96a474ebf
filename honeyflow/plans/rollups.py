"""Rollup jobs over the canonical event table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.operators import rollups as R
from honeyflow.plans.archive import EVENTS, canonical_events, event_table, typed_events
from honeyflow.sources.sinks import PointStore, publish, write_points, write_summary
from honeyflow.sources.streams import read_parquet_stream, read_stored
from honeyflow.sources.tables import GEO_BLOCKS, TOPIC_MESSAGES, load, table_path
from honeyflow.streaming.jobs import partials_stream


def events(spark: SparkSession, base: str) -> DataFrame:
    return canonical_events(load(spark, base, TOPIC_MESSAGES), load(spark, base, GEO_BLOCKS))


def narrow_events(spark: SparkSession, base: str) -> DataFrame:
    """The same events without the country and its lookup."""
    return typed_events(load(spark, base, TOPIC_MESSAGES))


def events_summary_view(spark: SparkSession, base: str) -> DataFrame:
    """Hourly summary by source type, event type, severity, addresses and country, stored by month."""
    return publish(R.events_summary(events(spark, base)), "events-summary", table_path(base, TOPIC_MESSAGES), write_summary)


def summary_merge(spark: SparkSession, base: str) -> DataFrame:
    """Summary partials recombined per date, source type and country."""
    return R.merge_summary(R.events_summary(events(spark, base)))


def event_points(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute event counts by source type and severity, kept in the hot store."""
    return publish(R.event_points(narrow_events(spark, base)), "hot-event-points", table_path(base, TOPIC_MESSAGES), write_points)


def threat_points(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute threat counts and mean risk by threat type and source, kept in the hot store."""
    return publish(R.threat_points(narrow_events(spark, base)), "hot-threat-points", table_path(base, TOPIC_MESSAGES), write_points)


def hourly_security_events(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean and maximum of the per-minute event counts, kept in the warm store."""
    found = R.hourly_events(R.event_points(narrow_events(spark, base)))
    return publish(found, "warm-hourly-events", table_path(base, TOPIC_MESSAGES), write_points)


def daily_threat_trends(spark: SparkSession, base: str) -> DataFrame:
    """Daily threat totals and mean risk from the per-minute threat points, kept in the warm store."""
    found = R.daily_threats(R.threat_points(narrow_events(spark, base)))
    return publish(found, "warm-daily-threats", table_path(base, TOPIC_MESSAGES), write_points)


RETENTION_AS_OF = datetime(2026, 3, 25, tzinfo=timezone.utc)


def retention_sweep(spark: SparkSession, base: str, policy: str = "hot",
                    as_of: datetime = RETENTION_AS_OF) -> DataFrame:
    """Stored event points after a retention policy has dropped what is too old as of a given time."""
    store = PointStore(R.event_points(narrow_events(spark, base)))
    store.expire(as_of - R.RETENTION[policy])
    return store.read()


def source_partials(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sketches of the distinct source addresses, kept up to date from the event stream."""
    store = event_table(spark, base)
    arriving = read_parquet_stream(spark, f"{store}/events", EVENTS)
    partials_stream(arriving, R.source_sketches, f"{store}/sources", f"{store}/sources-position").awaitTermination()
    return read_stored(spark, f"{store}/sources", "time timestamp, source_type string, event_count bigint, sources binary")


def approx_daily_unique_sources(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct source addresses per day and source type."""
    out = R.merge_sketches(source_partials(spark, base), [F.to_date("time").alias("date"), "source_type"])
    return out.withColumnRenamed("approx_unique", "approx_unique_sources")


def approx_hourly_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct source addresses per hour across all feeds."""
    return R.merge_sketches(source_partials(spark, base), ["time"]).withColumnRenamed("approx_unique", "approx_unique_ips")


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "events_summary_view",
    "summary_merge",
    "event_points",
    "threat_points",
    "hourly_security_events",
    "daily_threat_trends",
    "retention_sweep",
    "approx_daily_unique_sources",
    "approx_hourly_unique_ips",
]
