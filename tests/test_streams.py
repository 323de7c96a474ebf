"""Streaming runs return what the batch jobs return, over several micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from honeyflow.plans import metrics, rollups, streams
from honeyflow.sources.streams import read_parquet_stream
from honeyflow.sources.tables import GEO_BLOCKS, METRIC_SAMPLES, TOPIC_MESSAGES, load, table_path
from honeyflow.streaming import alerts as SA


def same_rows(a, b, float_cols=()):
    def norm(df):
        cols = [F.round(c, 9).alias(c) if c in float_cols else F.col(c) for c in df.columns]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    return norm(a) == norm(b.select(*a.columns))


def test_summary_stream_equals_batch(spark, small):
    got = streams.summary_stream(spark, small, max_files_per_trigger=2)
    assert same_rows(got, rollups.events_summary_view(spark, small), {"risk_score", "risk_sum"})


def land_messages(spark, small, base, condition):
    """Add some of the bus messages to the tables in ``base``."""
    load(spark, small, GEO_BLOCKS).write.mode("ignore").parquet(table_path(base, GEO_BLOCKS))
    load(spark, small, TOPIC_MESSAGES).where(condition).write.mode("append").parquet(table_path(base, TOPIC_MESSAGES))


def test_hourly_stream_equals_batch(spark, small):
    got = streams.hourly_events_stream(spark, small, max_files_per_trigger=2)
    assert same_rows(got, rollups.hourly_security_events(spark, small), {"mean_events"})


def test_daily_stream_equals_batch(spark, small):
    got = streams.daily_threats_stream(spark, small, max_files_per_trigger=2)
    assert same_rows(got, rollups.daily_threat_trends(spark, small), {"avg_risk"})


def test_alert_stream_equals_batch(spark, medium):
    want = metrics.high_threat_events_alert(spark, medium).unionByName(
        metrics.anomalous_ip_activity_alert(spark, medium))
    for _ in range(2):  # the second run finds nothing new
        got = streams.alert_hold_stream(spark, medium)
        assert same_rows(got.drop("description"), want.drop("description"), {"value"})


def test_alerts_fire_and_are_resolved_once_across_restarts(spark, medium, tmp_path):
    samples = load(spark, medium, METRIC_SAMPLES).where("hour(ts) between 8 and 15")
    folder, states, topic = (str(tmp_path / n) for n in ("samples", "states", "topic"))
    for hour in range(8, 17):  # the last file moves the watermark only
        part = samples.where(f"hour(ts) = {hour}") if hour < 16 else \
            samples.limit(1).withColumn("metric", F.lit("up")).withColumn("ts", F.lit(metrics.GRID_END) + F.expr("interval 5 minutes"))
        part.coalesce(1).write.mode("append").parquet(folder)
        if hour % 2 == 0:
            stream = read_parquet_stream(spark, folder, max_files_per_trigger=1)
            SA.hold_alerts(SA.alert_stream(stream, metrics.GRID_START, metrics.GRID_END), states, topic,
                           str(tmp_path / "position")).awaitTermination()
    alert = lambda name, evaluations: metrics._alert(evaluations(samples), name[1], name[0], *name[2:])
    want = alert(metrics.HIGH_THREAT, metrics.high_threat_evaluations).unionByName(
        alert(metrics.ANOMALOUS_IPS, metrics.anomalous_ip_evaluations))
    got = spark.read.schema(SA.STATE_COLUMNS).parquet(states).drop("batch_id")
    assert want.count() > 20 and spark.read.parquet(states).select("batch_id").distinct().count() > 2
    assert same_rows(got.drop("description"), want.drop("description"), {"value"})
    sent = spark.read.parquet(topic).select(F.from_json(F.col("value").cast("string"), ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in metrics.notifications(want).schema)).alias("n")).select("n.*")
    assert same_rows(sent, metrics.notifications(want), {"value", "peak_value"}) and sent.count() > 1


def test_parsers_accept_streaming_input(spark, small):
    from honeyflow.operators import normalize as N
    from honeyflow.sources.tables import LOG_LINES, table_path
    lines = read_parquet_stream(spark, table_path(small, LOG_LINES))
    for parsed in (N.parse_cowrie(lines), N.parse_firewall(lines), N.collect_records(lines)):
        assert parsed.isStreaming
