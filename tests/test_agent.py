"""Burst correlation and rule-based triage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from honeyflow.operators.correlate import correlate_bursts
from honeyflow.operators.triage import top_severity, triage

T0 = dt.datetime(2026, 1, 6, 0, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, source_ip string, severity string, "
                                       "event_type string")


def test_threshold_and_window_edges(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "ten", "high", "x") for i in range(10)]
    rows += [(T0 + dt.timedelta(seconds=i), "eleven", "high", "x") for i in range(11)]
    rows += [(T0 + dt.timedelta(seconds=i), None, "high", "x") for i in range(11)]
    rows += [(T0 + dt.timedelta(minutes=4, seconds=i), "split", "low", "x") for i in range(6)]
    rows += [(T0 + dt.timedelta(minutes=5, seconds=i), "split", "low", "x") for i in range(5)]
    rows += [(T0 + dt.timedelta(seconds=i), "nosev", None, None) for i in range(11)]
    got = {r["source_ip"]: r for r in correlate_bursts(events(spark, rows)).collect()}
    assert set(got) == {"eleven", "nosev"}
    assert got["eleven"]["event_count"] == 11 and got["eleven"]["window_start"] == T0
    assert got["eleven"]["window_end"] == T0 + dt.timedelta(minutes=5)
    assert got["nosev"]["severity_levels"] is None and got["nosev"]["attack_types"] is None


def test_distinct_values_sorted_by_code_point(spark):
    rows = [(T0, "a", s, t) for s, t in [("low", "b"), ("HIGH", "a"), ("low", "B"), ("medium", None)] * 3]
    got = correlate_bursts(events(spark, rows)).collect()[0]
    assert got["severity_levels"] == "HIGH,low,medium" and got["attack_types"] == "B,a,b"


def test_triage_table(spark):
    df = spark.createDataFrame([(s,) for s in ["CRITICAL", "medium", "info", None, "High "]], "s string")
    level, conf, prio = triage(F.col("s"))
    got = [tuple(r) for r in df.select(level, conf, prio).collect()]
    assert got == [("high", 0.6, "high"), ("medium", 0.6, "medium"), ("low", 0.4, "medium"),
                   ("low", 0.4, "medium"), ("low", 0.4, "medium")]


def test_top_severity(spark):
    df = spark.createDataFrame([("low,HIGH,medium",), ("info, critical",), ("bogus",), (None,)], "s string")
    got = [r[0] for r in df.select(top_severity(F.col("s"))).collect()]
    assert got == ["high", "critical", None, None]


def test_agent_tables_line_up(spark, small):
    from honeyflow.plans import agent
    ev = agent.security_agent(spark, small)
    actions = agent.planned_actions(spark, small)
    records = agent.training_records(spark, small)
    n = ev.count()
    assert n > 0 and actions.count() == n and records.count() == n
    assert ev.select("event_ref").distinct().count() == n
    assert actions.select("action_id").distinct().count() == n
    bursts = ev.where(F.col("event_source") == "processed-security-events").collect()
    assert all(r["attack_category"] == "unknown" and r["threat_level"] == "low" for r in bursts)
    assert all(r["description"].startswith("Investigate event None from ") for r in bursts)
    assert {r["status"] for r in actions.collect()} == {"pending"}
