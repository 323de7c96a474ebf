"""Raw landed log files as collected lines.

Collectors land finished files in a folder per feed.  These readers give the
same row shape the parsers take (``tag, file_path, byte_offset, ingest_time,
line``), batch or streaming.  The text source keeps each line's bytes as they
are (invalid UTF-8 included, as ``line`` is cast back to binary), the file
path comes from the ``_metadata`` column and the file's modification time
stands in for the collector's read time.  The text source does not expose
byte offsets, so ``byte_offset`` is the line's position in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.session import configure


def read_landed_lines(spark: SparkSession, path_glob: str, tag: str) -> DataFrame:
    """Lines of the landed files matching ``path_glob``, tagged ``tag`` (batch).

    The line position per file is numbered with a window per file, which is
    bounded by the file's size.
    """
    configure(spark)
    raw = spark.read.text(path_glob).select(
        F.lit(tag).alias("tag"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("ingest_time"),
        F.col("value").cast("binary").alias("line"), F.monotonically_increasing_id().alias("_seq"))
    w = Window.partitionBy("file_path").orderBy("_seq")
    return raw.select("tag", "file_path", (F.row_number().over(w) - 1).alias("byte_offset"),
                      "ingest_time", "line")


def stream_landed_lines(spark: SparkSession, folder: str, tag: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they land in ``folder`` (streaming; each file read once).

    Large files are split over tasks, so a line only knows where its split
    starts; ``number_lines`` gives the lines of a micro-batch their positions.
    """
    configure(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.lit(tag).alias("tag"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("ingest_time"), F.col("value").cast("binary").alias("line"))


def number_lines(batch: DataFrame) -> DataFrame:
    """Lines of a ``stream_landed_lines`` micro-batch with the positions that the batch reader gives them.

    A task reads the lines of a split one after the other, so a line's position
    is its place in the split plus the lines of the file's earlier splits.
    Lines that have their positions are returned as they are.
    """
    if "split_start" not in batch.columns:
        return batch
    split = ["file_path", "split_start"]
    lines = batch.withColumn("_seq", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("_seq").alias("_first"), F.count("*").alias("_n")).select(
        *split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(splits, split).select(
        "tag", "file_path", (F.col("_seq") - F.col("_first") + F.col("_before")).alias("byte_offset"), "ingest_time", "line")


def journal_unit(records: DataFrame, unit: str = "ssh.service") -> DataFrame:
    """Exported journal lines of one systemd unit, re-tagged ``system.auth``.

    ``records`` are journal export lines (JSON objects); other units are left
    out, as the collector does for the SSH unit.
    """
    unit_of = F.get_json_object(F.col("line").cast("string"), "$._SYSTEMD_UNIT")
    return records.where(unit_of == unit).withColumn("tag", F.lit("system.auth"))
