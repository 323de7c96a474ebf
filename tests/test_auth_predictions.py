"""SSH brute-force sources and threat-level predictions."""

from __future__ import annotations

import datetime as dt
import json

from honeyflow.operators import normalize as N
from honeyflow.operators.auth import bruteforce_sources, failed_logins
from honeyflow.plans import predictions
from honeyflow.plans.archive import typed_events
from honeyflow.sources.tables import load

T0 = dt.datetime(2026, 1, 6, 12, 0, 0)


def test_bruteforce_sources_from_syslog_and_journal(spark):
    # Made-up auth log lines and journal records for the test.
    rows = []
    for i in range(8):
        rows.append(("system.auth", f"/a{i}", i, T0,
                     f"Jan  6 11:5{i % 5}:0{i} web-1 sshd[7]: Failed password for root from 9.9.9.9 port 1 ssh2".encode()))
    for i in range(3):
        rec = {"_SYSTEMD_UNIT": "ssh.service", "_HOSTNAME": "web-2",
               "MESSAGE": "Failed password for invalid user bob from 9.9.9.9 port 2 ssh2",
               "__REALTIME_TIMESTAMP": str(int(dt.datetime(2026, 1, 6, 11, 53, i,
                                                          tzinfo=dt.timezone.utc).timestamp() * 1e6))}
        rows.append(("system.journal", "/j", 100 + i, T0, json.dumps(rec).encode()))
    for i in range(10):
        rows.append(("system.auth", "/b", 200 + i, T0,
                     f"Jan  6 11:51:0{i % 10} web-1 sshd[8]: Failed password for admin from 8.8.8.8 port 3 ssh2".encode()))
    rows.append(("system.auth", "/a0", 0, T0, rows[0][4]))
    rows.append(("system.auth", "/c", 0, T0, b"Jan  6 11:51:00 web-1 CRON[1]: Failed password for x from 7.7.7.7 port 1"))
    lines = spark.createDataFrame(rows, "tag string, file_path string, byte_offset bigint, "
                                        "ingest_time timestamp, line binary")
    got = bruteforce_sources(failed_logins(N.collect_records(lines))).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["source_ip"], r["failures"], r["invalid_user_attempts"], r["distinct_users"]) == \
        ("9.9.9.9", 11, 3, 2)
    assert r["usernames"] == "bob,root" and r["hosts"] == ["web-1", "web-2"]
    assert r["window_start"] == dt.datetime(2026, 1, 6, 11, 50)


def test_predictions_look_back_only(spark):
    months = [dt.datetime(2025, m, 3) for m in (10, 11, 12)]
    made = ([(f"a{i}", months[0], "honeypot", "login", "HIGH") for i in range(9)]
            + [("b0", months[1], "honeypot", "login", None), ("b1", months[1], "siem", None, "low")]
            + [(f"c{i}", months[2], "siem", None, "Medium") for i in range(9)])
    events = spark.createDataFrame(made, "event_key string, timestamp timestamp, source_type string, event_type string, severity string")
    got = {r[0]: r for r in predictions.predict(predictions.labelled(events)).collect()}
    assert set(got) == {r[0] for r in made if not r[0].startswith("a")}  # nothing comes before the first month
    assert got["b0"]["threat_level"] == "high" and got["b0"]["confidence"] > 0.9
    assert {got[f"c{i}"]["threat_level"] for i in range(9)} == {"high"}  # one low siem event weighs less than nine of all feeds
    assert all(0 < r["confidence"] <= 1 for r in got.values())


def test_predictions_beat_the_most_common_level(spark, medium):
    out = predictions.ml_threat_predictions(spark, medium)
    events = predictions.labelled(typed_events(load(spark, medium, "topic_messages"))).select("event_key", "label")
    rows = out.join(events, "event_key").where("label is not null").select("threat_level", "label").collect()
    labels = [r["label"] for r in rows]
    assert len(rows) > 1000
    assert sum(r[0] == r[1] for r in rows) / len(rows) >= max(map(labels.count, set(labels))) / len(rows) + 0.2
