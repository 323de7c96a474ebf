"""What the jobs store is read back whole, and retention drops whole days.  Points are made up."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from honeyflow.operators import rollups as R
from honeyflow.sources.sinks import PointStore


def rows(df):
    return sorted(map(repr, df.collect()))


def test_retention_drops_whole_days_and_splits_one(spark):
    at = lambda day, hour, minute=0: dt.datetime(2026, 1, day, hour, minute)
    times = [at(3, 5), at(4, 23, 59), at(5, 0), at(5, 11, 59), at(5, 12), at(5, 13), at(6, 0)]
    store = PointStore(spark.createDataFrame([(t, i) for i, t in enumerate(times)], "time timestamp, n int"))
    local = store.path.removeprefix("file:")
    untouched = glob.glob(f"{local}/day=2026-01-06/*.parquet")
    assert store.expire(dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)) == ["2026-01-03", "2026-01-04"]
    assert sorted(r["n"] for r in store.read().collect()) == [4, 5, 6]
    assert glob.glob(f"{local}/day=2026-01-06/*.parquet") == untouched != []


def test_distinct_sources_of_a_month_come_from_hourly_sketches(spark):
    events = spark.range(60_000).select(
        F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 40).alias("timestamp"), F.lit("honeypot").alias("source_type"),
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("10.0."), F.col("id") % 20_011)).alias("source_ip"))
    partials = R.source_sketches(events)
    assert partials.count() < 700 and "source_ip" not in partials.columns
    (month,) = R.merge_sketches(partials, [F.trunc("time", "month").alias("month")]).collect()
    exact = events.select(F.count_distinct("source_ip")).first()[0]
    assert month["event_count"] == 60_000 and abs(month["approx_unique"] - exact) <= 0.02 * exact
    none = R.merge_sketches(R.source_sketches(events.where("source_ip is null").limit(5)), ["source_type"]).first()
    assert none["approx_unique"] == 0
