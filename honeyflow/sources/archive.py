"""The stored archive: one document for each bus message, in monthly indices.

Documents lie under ``topic=<topic>/month=<yyyy.MM>``, below one folder for each
micro-batch if a stream wrote them.  Reading them without a schema would take
the month for a number and October for January, so use ``read_archive``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.operators.documents import with_metadata
from honeyflow.sources.sinks import archive_monthly

COLUMNS = ["index_name", "topic", "partition", "offset", "msg_key", "document"]
SCHEMA = ("index_name string, partition int, offset bigint, timestamp timestamp, msg_key string, document string, "
          "batch_id bigint, topic string, month string")


def store_documents(docs: DataFrame, path: str) -> None:
    """Write parsed messages (``decode_messages`` with ``keep_key``) as the documents of one folder."""
    named = with_metadata(docs).withColumn("index_name", F.concat("topic", F.lit("-"), F.date_format("timestamp", "yyyy.MM")))
    archive_monthly(named.select("index_name", "topic", "partition", "offset", "timestamp",
                                 F.col("key_text").alias("msg_key"), "document"), path, mode="overwrite")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All documents of an archive, also of one that is still empty; ``topic`` and ``month`` prune folders."""
    return spark.read.schema(SCHEMA).parquet(path)
