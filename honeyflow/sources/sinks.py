"""Batch sinks: archives, clustered tables, point stores and quarantine.

Every writer takes the destination folder as an argument and writes with
Spark's Parquet or JSON writers.  Layouts follow the readers: monthly
archives are partitioned by topic and month so a month filter prunes files,
and clustered tables are range-partitioned and sorted so Parquet row-group
statistics skip data on their sort keys.  Range partitioning samples the sort
keys, so no single task receives one hot key's month.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.session import job_store, work_dir
from honeyflow.sources.streams import MICROS_FORMAT, to_topic_records


def archive_monthly(docs: DataFrame, path: str, mode: str = "append") -> None:
    """Archived documents under ``topic=<t>/month=<yyyy.MM>``, from their ``index_name``."""
    docs.withColumn("month", F.regexp_extract("index_name", r"([0-9]{4}\.[0-9]{2})$", 1)) \
        .hint("rebalance", "topic", "month").write.mode(mode).partitionBy("topic", "month").parquet(path)


def archive_all(records: DataFrame, path: str, mode: str = "append") -> None:
    """The catch-all archive: every collected record as JSON lines, by tag and ingest date."""
    records.where(F.col("destination") == "archive") \
        .withColumn("date", F.to_date("ingest_time")) \
        .write.mode(mode).partitionBy("tag", "date").option("timestampFormat", MICROS_FORMAT).json(path)


def route_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Routed collector records, one folder per destination topic."""
    records.where(F.col("destination") != "archive") \
        .write.mode(mode).partitionBy("destination").parquet(path)


def write_topic(df: DataFrame, path: str, topic: str, key_col: str | None = None,
                mode: str = "append") -> None:
    """Rows as bus records (JSON values with nulls kept, optional key) in a topic folder."""
    to_topic_records(df, topic, key_col).write.mode(mode).parquet(f"{path.rstrip('/')}/{topic}")


def write_canonical(events: DataFrame, path: str, mode: str = "append") -> None:
    """The canonical event table partitioned by month of the event time."""
    events.withColumn("month", F.date_format("timestamp", "yyyyMM")) \
        .write.mode(mode).partitionBy("month").parquet(path)


def write_clustered(df: DataFrame, path: str, order: list[str], partition_by: list[str] | None = None,
                    mode: str = "append") -> None:
    """Range-partition on ``order``, sort each file on it, optionally partition folders.

    The partition columns lead the sort, so the writer's own requirement
    (rows grouped by partition folder) is already met and keeps this order.
    """
    lead = list(partition_by or [])
    out = df.repartitionByRange(*order).sortWithinPartitions(*lead, *order).write.mode(mode)
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)


def write_summary(summary: DataFrame, path: str, mode: str = "append") -> None:
    """The hourly summary stored by ``yyyyMM`` of its date, sorted on date, hour, type."""
    write_clustered(summary.withColumn("month", F.date_format("date", "yyyyMM")), path,
                    ["date", "hour", "source_type", "event_type"], ["month"], mode)


def write_chains(chains: DataFrame, path: str, mode: str = "append") -> None:
    """Attack chains sorted on start time and source address."""
    write_clustered(chains, path, ["timestamp", "source_ip"], None, mode)


def write_points(points: DataFrame, path: str, mode: str = "append", time_col: str = "time") -> None:
    """Time-series points in a retention store, partitioned by day for cheap expiry."""
    points.withColumn("day", F.date_format(time_col, "yyyy-MM-dd")) \
        .write.mode(mode).partitionBy("day").parquet(path)


def quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Rejected inputs, one folder per stage."""
    rejects.write.mode(mode).partitionBy("stage").parquet(path)


def publish(df: DataFrame, name: str, source: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Store a job's result as the newest version under ``name``, with one of the writers above; returns it as stored.

    ``source`` is the input that it came from.  Readers of ``latest`` see the version before until this one is complete.
    """
    path = f"{job_store(df.sparkSession, name, source)}/version={time.time_ns()}"
    write(df, path)
    return _read_version(df.sparkSession, path, df.schema)


def latest(spark: SparkSession, name: str, source: str, schema) -> DataFrame:
    """The newest complete version that ``publish`` stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(job_store(spark, name, source))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    marks = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    return _read_version(spark, max(m.getPath().getParent().toString() for m in marks), schema)


def _read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema])


class PointStore:
    """A retention store of time-series points, by day, in a folder of its own making."""

    def __init__(self, points: DataFrame, time_col: str = "time"):
        self.spark, self.schema, self.time_col = points.sparkSession, points.schema, time_col
        self.path = work_dir(self.spark, "points")
        write_points(points, self.path, time_col=time_col)

    def read(self) -> DataFrame:
        return _read_version(self.spark, self.path, self.schema)

    def expire(self, cutoff: datetime) -> list[str]:
        """Drop all points before ``cutoff`` (UTC); returns the days dropped as a whole.

        Days before it go with their folders, and only the day that the cutoff
        splits is written again.  Later days keep their files.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        days = sorted(s.getPath().getName().removeprefix("day=") for s in files.globStatus(path(self.path, "day=*")))
        split = cutoff.strftime("%Y-%m-%d")
        if split in days:
            folder = f"{self.path}/day={split}"
            kept = self.spark.read.parquet(folder).where(F.col(self.time_col) >= F.lit(cutoff))
            kept.write.parquet(f"{self.path}-{split}")
            files.delete(path(folder), True)
            files.rename(path(f"{self.path}-{split}"), path(folder))
        gone = [day for day in days if day < split]
        for day in gone:
            files.delete(path(self.path, f"day={day}"), True)
        return gone
