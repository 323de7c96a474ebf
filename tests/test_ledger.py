"""The offset ledger, and the streams that take each message once.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from honeyflow.sources.archive import read_archive
from honeyflow.sources.streams import read_parquet_stream
from honeyflow.streaming import producers as P

MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def land(spark, folder, messages):
    rows = [(topic, 0, offset, at, None, value.encode()) for topic, offset, at, value in messages]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_each_identity_is_archived_once_in_every_month(spark, tmp_path):
    landed, archive, rejects, position = (str(tmp_path / n) for n in ("landed", "archive", "rejects", "position"))
    month = lambda m: dt.datetime(2025, m, 5, 12)

    def run():
        stream = read_parquet_stream(spark, landed, MESSAGES)
        P.topic_archiver_stream(stream, archive, rejects, position).awaitTermination()
        return sorted((r["topic"], r["offset"], r["month"]) for r in read_archive(spark, archive).collect())

    land(spark, landed, [("siem-elastic", 0, month(9), "no json")])  # nothing to archive at first
    assert run() == []
    told = [("siem-elastic", i, month(m), json.dumps({"n": i})) for i, m in enumerate((9, 10, 11), 1)]
    land(spark, landed, told + told[:1])
    expected = [("siem-elastic", i, f"2025.{m:02}") for i, m in enumerate((9, 10, 11), 1)]
    assert run() == expected
    (tmp_path / "archive" / "batch_id=1" / "topic=siem-elastic" / "month=2025.10" / "unreadable.parquet").write_bytes(b"x")
    land(spark, landed, told + [("siem-elastic", 0, month(9), "no json"), ("siem-elastic", 4, month(10), "{}")])
    with pytest.raises(Exception, match="unreadable"):  # a batch never opens the archive; reading it does
        run()
    (tmp_path / "archive" / "batch_id=1" / "topic=siem-elastic" / "month=2025.10" / "unreadable.parquet").unlink()
    assert run() == sorted(expected + [("siem-elastic", 4, "2025.10")])
    assert spark.read.parquet(rejects).count() == 1


def test_snapshots_are_triaged_after_a_batch_without_any(spark, tmp_path):
    landed = str(tmp_path / "landed")
    snapshot = json.dumps({"host": "h", "timestamp": "2026-01-06T12:00:00", "status": "critical", "cpu_percent": 99.0})
    at = dt.datetime(2026, 1, 6, 12)
    for messages in ([("siem-elastic", 0, at, "{}")], [("enriched-events", 0, at, snapshot)], [("enriched-events", 0, at, snapshot)]):
        land(spark, landed, messages)
        P.agent_snapshot_stream(read_parquet_stream(spark, landed, MESSAGES), str(tmp_path / "alerts"), str(tmp_path / "training"),
                                str(tmp_path / "position")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "training")).count() == 1
