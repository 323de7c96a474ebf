"""Counter increase, rates, panels and alert holding."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from honeyflow.operators import metrics as M
from honeyflow.plans import metrics as PM

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def samples(spark, points, metric="m", severity=None):
    rows = [(metric, "i", severity, None, None, EPOCH + dt.timedelta(seconds=s), float(v))
            for s, v in points]
    return spark.createDataFrame(rows, "metric string, instance string, severity string, "
                                       "threat_level string, source_ip string, ts timestamp, value double")


def increase_at(spark, points, range_s, t_s):
    t = EPOCH + dt.timedelta(seconds=t_s)
    rows = M.counter_increase(samples(spark, points), M.SERIES_COLUMNS, range_s, t, t).collect()
    return [r["increase"] for r in rows]


def test_reset_and_extrapolation(spark):
    got = increase_at(spark, [(15, 100), (30, 130), (45, 10), (60, 40)], 60, 60)
    assert got == [pytest.approx(93.3333333333, rel=1e-9)]


def test_single_sample_gives_no_row(spark):
    assert increase_at(spark, [(15, 100), (90, 130)], 60, 60) == []


def test_copies_count_once(spark):
    assert increase_at(spark, [(15, 100), (15, 100), (30, 130), (45, 10), (60, 40)], 60, 60) == \
        [pytest.approx(93.3333333333, rel=1e-9)]


def evaluations(spark, points, range_s, divisor, threshold, hold_s, end_s):
    start = EPOCH
    end = EPOCH + dt.timedelta(seconds=end_s)
    inc = M.counter_increase(samples(spark, points), M.SERIES_COLUMNS, range_s, start, end)
    true = inc.select("series", "t", (F.col("increase") / divisor).alias("value")) \
        .where(F.col("value") > threshold)
    return {int((r["t"] - EPOCH.replace(tzinfo=None)).total_seconds()): r["state"]
            for r in M.hold(true, "series", hold_s, start).collect()}


def test_high_threat_rate_and_hold(spark):
    points = [(s, 12 * s) for s in range(0, 601, 15)]
    rate = M.counter_increase(samples(spark, points), M.SERIES_COLUMNS, 300,
                              EPOCH + dt.timedelta(seconds=300), EPOCH + dt.timedelta(seconds=300)).collect()
    assert rate[0]["increase"] / 300 == pytest.approx(12.0)
    states = evaluations(spark, points, 300, 300.0, 10.0, 120, 600)
    assert states[255] == "pending" and states[375] == "firing"
    assert min(s for s, v in states.items() if v == "firing") - min(states) == 120


def test_broken_run_never_fires(spark):
    true_ticks = list(range(0, 8 * 15, 15)) + list(range(9 * 15, 17 * 15, 15))
    df = spark.createDataFrame([("k", EPOCH + dt.timedelta(seconds=s)) for s in true_ticks],
                               "series string, t timestamp")
    got = [r["state"] for r in M.hold(df, "series", 120, EPOCH).collect()]
    assert got and set(got) == {"pending"}


def test_anomalous_ip_hold(spark):
    points = [(s, 5 * s / 15) for s in range(0, 4801, 15)]
    states = evaluations(spark, points, 3600, 1.0, 1000.0, 300, 4800)
    assert states[3015] == "pending" and states[3315] == "firing"
    assert 3300 not in states or states[3300] == "pending"


def test_event_counters_step_values(spark):
    counts = spark.createDataFrame([("a", 0, 3), ("a", 30_000_000, 2)], "k string, t_us bigint, n bigint")
    out = M.cumulative_on_grid(counts, ["k"], EPOCH, EPOCH + dt.timedelta(seconds=60))
    base = EPOCH.replace(tzinfo=None)
    got = sorted((int((r["t"] - base).total_seconds()), r["value"]) for r in out.collect())
    assert got == [(0, 3.0), (15, 3.0), (30, 5.0), (45, 5.0), (60, 5.0)]


def test_event_counters_are_spread_over_tasks(spark):
    counts = spark.createDataFrame([(f"k{i}", 0, 1) for i in range(100)], "k string, t_us bigint, n bigint")
    out = M.cumulative_on_grid(counts, ["k"], EPOCH, EPOCH + dt.timedelta(hours=1))
    per_task = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 100 * 241 and max(per_task) < 50 * 241


def duck(base, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW metric_samples AS SELECT * FROM '{base}/metric_samples.parquet'")
    return con.sql(sql).fetchall()


def normalise(rows, float_cols):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if i in float_cols and v is not None else
                         (v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v)
                         for i, v in enumerate(r)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name, float_cols", [
    ("counter_increase", {6}),
    ("threat_level_panel", {2}),
    ("events_per_second_panel", {5}),
    ("top_source_ips_panel", {3}),
])
def test_matches_duckdb_sql(spark, medium, name, float_cols):
    job = getattr(PM, name)
    sql = getattr(PM, name.upper() + "_SQL")
    got = normalise([tuple(r) for r in job(spark, medium).collect()], float_cols)
    want = normalise(duck(medium, sql), float_cols)
    assert len(got) == len(want) and got == want


def test_notifications_are_sent_once_over_runs(spark, small):
    from honeyflow.plans.metrics import alert_notifications
    from honeyflow.session import kept_dir
    found = [alert_notifications(spark, small).count() for _ in range(2)]
    assert found[0] == found[1] == spark.read.parquet(kept_dir(spark, "bus") + "/alert-notifications").count() > 0
