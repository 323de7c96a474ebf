"""Late messages, landed files, number and address texts at their limits.  All rows are made up for the tests."""

from __future__ import annotations


from pyspark.sql import functions as F

from honeyflow.functions import ip, jsonv
from honeyflow.operators import metrics as M
from honeyflow.session import work_dir
from honeyflow.sources.landing import number_lines, read_landed_lines, stream_landed_lines
from honeyflow.sources.sinks import write_topic
from honeyflow.sources.streams import read_parquet_stream
from honeyflow.sources.tables import METRIC_SAMPLES, TOPIC_MESSAGES, load
from honeyflow.operators.documents import SOURCE_TOPICS
from honeyflow.streaming import producers as P


def test_archive_keeps_messages_that_arrive_newest_first(spark, small):
    messages = load(spark, small, TOPIC_MESSAGES)
    folder = work_dir(spark, "landed")
    bounds = [*messages.select(F.percentile_approx("timestamp", [0.0, 0.25, 0.5, 0.75])).first()[0], None]
    for i in range(3, -1, -1):
        part = messages.where(F.col("timestamp") >= bounds[i])
        part = part if bounds[i + 1] is None else part.where(F.col("timestamp") < bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
    stream = read_parquet_stream(spark, folder, max_files_per_trigger=1)
    out, quarantine, check = work_dir(spark, "a"), work_dir(spark, "q"), work_dir(spark, "c")
    P.topic_archiver_stream(stream, out, quarantine, check).awaitTermination()
    filed = spark.read.parquet(out).count() + spark.read.parquet(quarantine).count()
    expected = messages.where(F.col("topic").isin(*SOURCE_TOPICS)).select("topic", "partition", "offset").distinct().count()
    assert filed == expected


def test_landed_lines_keep_their_place_across_restarts(spark, tmp_path):
    folder, check = tmp_path / "in", str(tmp_path / "check")
    folder.mkdir()
    (folder / "a.log").write_bytes(b"one\n\xff two\n\nfour")
    def run():
        stream = stream_landed_lines(spark, str(folder), "system.auth")
        stream.writeStream.foreachBatch(lambda batch, _: number_lines(batch).write.mode("append").parquet(
            str(tmp_path / "out"))).option("checkpointLocation", check).trigger(availableNow=True).start().awaitTermination()
    run()
    (folder / "b.log").write_bytes(b"five\n")
    run()
    rows = spark.read.parquet(str(tmp_path / "out")).select(
        F.regexp_extract("file_path", "[^/]+$", 0), "byte_offset", "line").collect()
    assert sorted((a, b, bytes(c)) for a, b, c in rows) == [
        ("a.log", 0, b"one"), ("a.log", 1, b"\xff two"), ("a.log", 2, b""), ("a.log", 3, b"four"), ("b.log", 0, b"five")]


def test_large_landed_files_are_split_over_tasks(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    for name, n in (("a.log", 300), ("b.log", 90)):
        (folder / name).write_bytes(b"".join(b"%s line %d\r\n" % (name.encode(), i) for i in range(n)))
    limits = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "10",
              "spark.sql.sources.binaryFile.maxLength": "1000"}
    before = {key: spark.conf.get(key) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        stream_landed_lines(spark, str(folder), "t").writeStream.foreachBatch(
            lambda batch, _: number_lines(batch).write.mode("append").parquet(out)).option(
            "checkpointLocation", str(tmp_path / "check")).trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert [(r[1][-5:], r[2], bytes(r[4])) for r in got] == [
        (name, i, f"{name} line {i}".encode()) for name, n in (("a.log", 300), ("b.log", 90)) for i in range(n)]
    assert got == sorted(map(tuple, read_landed_lines(spark, str(folder), "t").collect()))


def test_only_a_lone_object_parses(spark):
    texts = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1} junk }', '{"a":1},{"b":2}', '{"a":1}] [{}', '{"a":[1,{"b":2}]}', '[1]', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", jsonv.parse_object(F.col("t")).isNotNull()).collect()
    assert [t for t, ok in got if ok] == ['{"a":1}', '{"a":[1,{"b":2}]}', "{}"]


def test_addresses_end_with_the_text(spark):
    cases = {"1.2.3.4": True, "1.2.3.4\n": False, "fe80::5efe:192.0.2.1": True, "1:2:3:4:5:6:1.2.3.4": True,
             "1:2:3:4:5::1.2.3.4": True, "::1.2.3.4": True, "1:2:3:4:5:6:7:1.2.3.4": False, "::1\n": False}
    df = spark.createDataFrame([(c,) for c in cases], "a string")
    assert {r[0]: r[1] for r in df.select("a", ip.is_ip(F.col("a"))).collect()} == cases


def test_double_fields_are_not_rounded(spark):
    field = jsonv.Fields(["x"])
    df = spark.createDataFrame([('{"x":0.123456789}',), ('{"x":1e-7}',), ('{"x":"0.7999999"}',)], "t string")
    got = field.extract(df, F.try_parse_json("t")).select(field["x"].double).collect()
    assert [r[0] for r in got] == [0.123456789, 1e-7, 0.7999999]


def test_topic_records_keep_microseconds(spark):
    path = work_dir(spark, "topic")
    write_topic(spark.sql("select timestamp'2026-01-06 01:02:03.123456' as ts"), path, "t")
    assert b"01:02:03.123456Z" in bytes(spark.read.parquet(path + "/t").first()["value"])


def test_older_samples_change_no_panel(spark, small):
    samples = load(spark, small, METRIC_SAMPLES)
    start, end = M.utc(2026, 1, 6, 12), M.utc(2026, 1, 6, 13)
    older = samples.withColumn("ts", F.col("ts") - F.expr("interval 365 days"))
    run = lambda df: M.counter_increase(df, M.SERIES_COLUMNS, 300, start, end)
    assert run(samples.union(older)).exceptAll(run(samples)).count() == 0
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts" in run(samples)._jdf.queryExecution().toString()
