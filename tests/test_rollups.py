"""Summaries merge exactly; approximate distinct counts stay within bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from honeyflow.operators import rollups as R
from honeyflow.plans import rollups as P

T0 = dt.datetime(2026, 1, 6, 10, 0, 0)
SCHEMA = ("event_key string, timestamp timestamp, ingest_time timestamp, source_type string, "
          "event_type string, severity string, source_ip string, destination_ip string, "
          "source_port int, destination_port int, host string, country string, risk_score double")


def ev(spark, risks):
    rows = [(f"k{i}", T0, T0, "honeypot", "x", "high", "1.1.1.1", None, None, None, None, "C", r)
            for i, r in enumerate(risks)]
    return spark.createDataFrame(rows, SCHEMA)


def test_partials_merge_to_weighted_mean(spark):
    partials = R.summary_partials(ev(spark, [10.0])).unionByName(R.summary_partials(ev(spark, [20.0, 30.0, 40.0])))
    row = R.finish_summary(partials).collect()[0]
    assert row["event_count"] == 4 and row["risk_score"] == 25.0 and row["unique_sources"] == 1
    merged = R.merge_summary(R.finish_summary(partials)).collect()[0]
    assert merged["risk_score"] == 25.0


def test_merge_equals_direct_grain(spark, small):
    events = P.events(spark, small)
    merged = R.merge_summary(R.events_summary(events))
    direct = events.groupBy(F.to_date("timestamp").alias("date"), "source_type", "country").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("source_ip").alias("unique_sources"),
        F.avg("risk_score").alias("risk_score"))
    key = ["date", "source_type", "country"]
    a = sorted((tuple(r) for r in merged.select(*key, "event_count", "unique_sources",
                                               F.round("risk_score", 9)).collect()), key=repr)
    b = sorted((tuple(r) for r in direct.select(*key, "event_count", "unique_sources",
                                               F.round("risk_score", 9)).collect()), key=repr)
    assert a == b


def test_approx_distinct_within_five_percent(spark, medium):
    events = P.events(spark, medium)
    approx = P.approx_daily_unique_sources(spark, medium)
    exact = events.groupBy(F.to_date("timestamp").alias("date"), "source_type") \
        .agg(F.count_distinct("source_ip").alias("exact"))
    joined = approx.join(exact, ["date", "source_type"], "full").collect()
    assert joined
    for r in joined:
        assert abs(r["approx_unique_sources"] - r["exact"]) <= 0.05 * max(r["exact"], 1)


def test_retention_is_subset(spark, small):
    points = P.event_points(spark, small)
    kept = P.retention_sweep(spark, small)
    assert kept.subtract(points).count() == 0
    cutoff = P.RETENTION_AS_OF - R.RETENTION["hot"]
    assert kept.where(F.col("time") < F.lit(cutoff)).count() == 0


def test_points_and_their_rollups_by_hand(spark):
    at = lambda minutes, seconds=0: T0 + dt.timedelta(minutes=minutes, seconds=seconds)
    rows = [(at(0), "high", 0.2), (at(0, 59.999999), "HIGH ", 0.4), (at(1), "high", None), (at(1), "low", 0.9), (at(60), "critical", 1.0)]
    events = spark.createDataFrame([(*r, "siem", "x") for r in rows],
                                   "timestamp timestamp, severity string, risk_score double, source_type string, event_type string")
    points = R.threat_points(events)
    got = [(r.time, r.threat_count, None if r.risk_score is None else round(r.risk_score, 12)) for r in points.orderBy("time").collect()]
    assert got == [(at(0), 2, 0.3), (at(1), 1, None), (at(60), 1, 1.0)]
    (day,) = R.daily_threats(points).collect()
    assert (day.time, day.total_threats, round(day.avg_risk, 12)) == (dt.datetime(2026, 1, 6), 4, 0.65)
    hours = R.hourly_events(R.event_points(events.where("severity = 'high' or severity = 'low'")))
    assert sorted((r.severity, r.time, r.mean_events, r.max_events) for r in hours.collect()) == [
        ("high", T0, 1.0, 1), ("low", T0, 1.0, 1)]
