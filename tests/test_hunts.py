"""Investigation jobs on hand-worked rows, all of them made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from honeyflow.operators.auth import break_ins, password_logins
from honeyflow.plans import archive, metrics

T0 = dt.datetime(2026, 1, 6, 12)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_passwords_from_whole_messages(spark):
    def record(offset, message, read=0, journal=False):
        told = {"_SYSTEMD_UNIT": "ssh.service", "_HOSTNAME": "j", "MESSAGE": message} if journal else {"host": "h", "message": message}
        return "archive", "system.auth", "/a", offset, at(read), at(offset + read), told

    rows = [record(0, "Accepted password for  from 1.1.1.1 port 22 ssh2"),
            record(1, "Failed password for a from b from 2.2.2.2 port 9 ssh2", journal=True),
            record(2, "Accepted publickey for a from 1.1.1.1 port 22 ssh2"),
            record(3, "Accepted password for a from 1.1.1.1 port 22 ssh2 again"),
            record(4, "Accepted password for a from 1.1.1.1 port 22 ssh2", read=50),
            record(4, "Accepted password for a from 1.1.1.1 port 22 ssh2", read=5)]
    records = spark.createDataFrame(rows, "destination string, tag string, file_path string, byte_offset bigint,"
                                    "ingest_time timestamp, event_time timestamp, record map<string,string>")
    assert sorted(map(tuple, password_logins(records).collect())) == [
        ("/a", 0, at(0), "h", True, "", "1.1.1.1"), ("/a", 1, at(1), "j", False, "a from b", "2.2.2.2"),
        ("/a", 4, at(9), "h", True, "a", "1.1.1.1")]


def test_break_ins_equal_a_scan_of_all_earlier_events(spark):
    dice = random.Random(4)
    ips = ["1.1.1.1", "2.2.2.2", "3.3.3.3"]  # times on a coarse grid, so that many are exactly an hour apart
    tried = [("/a", i, at(600 * dice.randrange(60)), "h", dice.random() < 0.2, "u", dice.choice(ips)) for i in range(400)]
    attacks = [(dice.choice(ips[1:]), at(600 * dice.randrange(20, 90))) for _ in range(30)]
    want = []
    for path, offset, time, host, accepted, user, ip in tried:
        failed = sum(not t[4] and t[6] == ip and time - dt.timedelta(hours=1) <= t[2] < time for t in tried)
        attacked = sum(a == ip and t < time for a, t in attacks)
        if accepted and (failed > 10 or attacked):
            want.append((path, offset, time, host, user, ip, failed, attacked))
    got = break_ins(spark.createDataFrame(tried, "file_path string, byte_offset bigint, time timestamp, host string,"
                                          "accepted boolean, username string, source_ip string"),
                    spark.createDataFrame(attacks, "source_ip string, time timestamp"))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_notifications_are_sent_once(spark, tmp_path):
    def episode(instance, start, ticks):
        return [("A", instance, None, None, at(start + 15 * i), state, at(start), value, "critical", "much")
                for i, (state, value) in enumerate(ticks)]

    rows = (episode("ends", 0, [("pending", 30.0), ("firing", 12.0), ("firing", 11.0)])
            + episode("goes on", 0, [("firing", 12.0), ("firing", 40.0), ("firing", 13.0), ("firing", 14.0)])
            + episode("never fires", 0, [("pending", 12.0)]))
    states = spark.createDataFrame(rows, "alertname string, instance string, threat_level string, source_ip string, t timestamp,"
                                   "state string, active_since timestamp, value double, alert_severity string, summary string")
    found = metrics.notifications(states, at(45))
    got = sorted((r["instance"], r["status"], r["t"], r["value"], r["peak_value"]) for r in found.collect())
    assert got == [("ends", "firing", at(15), 12.0, 30.0), ("ends", "resolved", at(45), 11.0, 30.0),
                   ("goes on", "firing", at(0), 12.0, 12.0)]
    metrics.notify(found.where("instance = 'ends'"), str(tmp_path))
    metrics.notify(found, str(tmp_path))
    sent = spark.read.parquet(str(tmp_path / "alert-notifications"))
    assert sent.count() == sent.select("value").distinct().count() == 3


def test_only_whole_months_expire(spark):
    rows = [("t", dt.datetime(2025, 12, 31, 23, 59)), ("t", dt.datetime(2025, 12, 1)), ("t", dt.datetime(2026, 1, 1)), ("u", dt.datetime(2026, 1, 1))]
    archived = spark.createDataFrame(rows, "topic string, timestamp timestamp")
    expired = lambda day: [tuple(r) for r in archive.expired_indices(archived, day, 90).collect()]
    assert expired("2026-04-01T00:00:00Z") == [("t-2025.12", "t", dt.date(2025, 12, 1), 2, dt.datetime(2025, 12, 31, 23, 59))]
    assert expired("2026-03-31T23:59:59Z") == []


def test_event_points_need_no_location(spark, small):
    from honeyflow.plans import rollups
    assert not any("geo_blocks" in f for f in rollups.event_points(spark, small).inputFiles())


def test_indicators_pass_on_their_own_type_and_confidence(spark, tmp_path):
    told = [("ip", "1.1.1.1", 0.8), ("ip", "2.2.2.2", 0.7999999), ("domain", "x.example", 0.9), ("ip", "3.3.3.3", None), ("ip", "4.4.4.4", 1)]
    value = {"siem_vendor": "v", "confidence": 1.0, "indicators": [dict(zip(("type", "value", "confidence"), i)) for i in told]}
    spark.createDataFrame([("siem-splunk", 0, 5, T0, None, json.dumps(value).encode())] * 2,
                          "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary") \
        .write.parquet(str(tmp_path / "topic_messages.parquet"))
    got = archive.siem_indicators(spark, str(tmp_path)).collect()
    assert sorted((r.offset, r.indicator_index, r.value, r.confidence) for r in got) == [(5, 0, "1.1.1.1", 0.8), (5, 4, "4.4.4.4", 1.0)]
