"""Streaming sources and sinks: landed Parquet folders and the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.session import configure

MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # timestamps in JSON, with all their digits


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hpath)


def read_parquet_stream(spark: SparkSession, path: str, schema=None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Tail a Parquet folder as a stream; new files are read once each.

    A single file is streamed as its folder filtered to that file name.
    """
    configure(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a stream has stored so far under ``path``; no rows if it has stored nothing yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*spark.createDataFrame([], schema).columns)


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to bus topics; rows have the envelope ``key, value, topic, partition, offset, timestamp``.

    Needs Spark's Kafka connector on the class path.  The same envelope
    stored as Parquet can be streamed with ``read_parquet_stream`` instead.
    """
    configure(spark)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def to_topic_records(df: DataFrame, topic: str, key_col: str | None = None,
                     timestamp_format: str = MICROS_FORMAT) -> DataFrame:
    """Rows as bus records: JSON values with nulls and microseconds kept, an optional key, a topic."""
    value_cols = [c for c in df.columns if c != key_col]
    options = {"ignoreNullFields": "false", "timestampFormat": timestamp_format}
    value = F.to_json(F.struct(*value_cols), options)
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), value.cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def store_records(records: DataFrame, path: str) -> None:
    """Write bus records to a new folder in the envelope that ``read_topics`` returns."""
    records.select("key", "value", "topic", F.spark_partition_id().alias("partition"),
                   F.monotonically_increasing_id().alias("offset"),
                   F.current_timestamp().alias("timestamp")).write.parquet(path)
