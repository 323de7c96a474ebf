"""Sinks round-trip, prune by partition, and streaming producers resume without repeats."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from honeyflow.operators.agent import bursts_from_records
from honeyflow.operators.documents import archive_documents
from honeyflow.plans import agent, archive, rollups
from honeyflow.session import work_dir
from honeyflow.sources import sinks
from honeyflow.sources.archive import read_archive
from honeyflow.sources.streams import read_parquet_stream
from honeyflow.sources.tables import  TOPIC_MESSAGES, load, table_path
from honeyflow.streaming import producers as P
from honeyflow.plans.agent import burst_input


def test_monthly_archive_round_trip_and_pruning(spark, small):
    docs = archive_documents(load(spark, small, TOPIC_MESSAGES))
    path = work_dir(spark, "archive")
    sinks.archive_monthly(docs, path)
    back = read_archive(spark, path)
    for stored in (back.select(*docs.columns), *[archive.topic_archiver(spark, small) for _ in range(2)]):
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
    plan = back.where(F.col("month") == "2026.01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_summary_store_is_sorted_within_files(spark, small):
    summary = rollups.events_summary_view(spark, small)
    path = work_dir(spark, "summary")
    sinks.write_summary(summary, path)
    back = spark.read.parquet(path)
    assert back.count() == summary.count()
    rows = back.select(F.input_file_name().alias("f"), "date", "hour", "source_type").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["f"], []).append((r["date"], r["hour"], r["source_type"] or ""))
    assert all(v == sorted(v) for v in by_file.values())


def test_topic_archiver_stream_writes_each_identity_once(spark, small):
    messages = read_parquet_stream(spark, table_path(small, TOPIC_MESSAGES))
    out, quarantine, ck = work_dir(spark, "a"), work_dir(spark, "aq"), work_dir(spark, "ack")
    P.topic_archiver_stream(messages, out, quarantine, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.count() == archive.topic_archiver(spark, small).count()


def test_burst_stream_rows_are_batch_rows(spark, medium):
    messages = read_parquet_stream(spark, table_path(medium, TOPIC_MESSAGES))
    stream = P.burst_stream(burst_input(messages, distinct=False))
    out, ck = work_dir(spark, "b"), work_dir(spark, "bck")
    P.publish_bursts(stream, out, ck).awaitTermination()
    published = spark.read.parquet(out)
    batch = agent.burst_correlator(spark, medium)
    assert 0 < published.count() <= batch.count()
    parsed = published.select(F.from_json(F.col("value").cast("string"),
                                          "window_start timestamp, source_ip string, event_count bigint").alias("b")) \
        .select("b.*")
    assert parsed.subtract(batch.select("window_start", "source_ip", "event_count")).count() == 0


def test_agent_streams_file_every_event_once(spark, medium):
    messages = read_parquet_stream(spark, table_path(medium, TOPIC_MESSAGES))
    bursts_out, ck = work_dir(spark, "pb"), work_dir(spark, "pbck")
    P.publish_bursts(P.burst_stream(burst_input(messages, distinct=False)), bursts_out, ck).awaitTermination()
    alerts_path, training_path = work_dir(spark, "alerts"), work_dir(spark, "training")
    records = read_parquet_stream(spark, bursts_out)
    for _ in range(2):
        P.agent_burst_stream(records, alerts_path, training_path,
                             bursts_out + "-agent-ck").awaitTermination()
    P.agent_snapshot_stream(read_parquet_stream(spark, table_path(medium, TOPIC_MESSAGES)),
                            alerts_path + "-snap", training_path + "-snap",
                            bursts_out + "-snap-ck").awaitTermination()
    alerts = spark.read.parquet(alerts_path)
    published = spark.read.parquet(bursts_out).count()
    assert alerts.count() == published == alerts.select("event_ref").distinct().count()
    batch = agent.security_agent(spark, medium)
    snaps = batch.where(F.col("event_source") == "enriched-events")
    assert spark.read.parquet(alerts_path + "-snap").count() == snaps.count()
    training = spark.read.parquet(training_path)
    assert training.count() == published
    assert {r["index_name"] for r in training.select("index_name").distinct().collect()} <= \
        {r["index_name"] for r in agent.training_records(spark, medium).select("index_name").distinct().collect()}


def test_late_bursts_are_repaired_once(spark, tmp_path):
    noon, folder = dt.datetime(2026, 1, 6, 12), str(tmp_path / "messages")

    def land(first_offset, start, n):  # made-up records of one address, two seconds apart, each delivered twice
        rows = []
        for i in range(n):
            at = start + dt.timedelta(seconds=2 * i)
            told = {"timestamp": at.isoformat(), "source_ip": "9.9.9.9", "severity": "low", "event_type": "x"}
            rows += [("honeypot-cowrie", 0, first_offset + i, at, None, json.dumps(told).encode())] * 2
        spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary") \
            .write.mode("append").parquet(folder)

    def publish():
        stream = P.burst_stream(burst_input(read_parquet_stream(spark, folder), distinct=False))
        P.publish_bursts(stream, out, checkpoint).awaitTermination()

    def published():
        return sorted((r.window_start, r.event_count) for r in bursts_from_records(spark.read.parquet(out)).collect())

    out, checkpoint = str(tmp_path / "bursts"), str(tmp_path / "checkpoint")
    hours = lambda n: noon + dt.timedelta(hours=n)
    land(0, noon, 12)
    land(100, hours(2), 12)
    publish()
    assert published() == [(noon, 12)]  # the later window is still open
    land(200, hours(-3), 11)
    publish()
    assert published() == [(noon, 12)]  # the stream has dropped the late records
    for _ in range(2):
        P.repair_bursts(agent.bursts(spark.read.parquet(folder)), out, hours(-6), hours(1))
        assert published() == [(hours(-3), 11), (noon, 12)]
