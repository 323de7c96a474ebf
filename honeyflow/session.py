"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need for correct results: all times are UTC, and JSON
# objects with a repeated key keep the last value, as Python's json module
# does, both when parsed to VARIANT and when read into a map.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings that help at scale; applied only where the session leaves them unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming checkpoints write there.  On a
    cluster the setting (or a checkpoint folder set on the SparkContext) must
    name shared storage; only a local session with neither gets a temporary
    folder of its own, registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="honeyflow-"))
        base = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    leaf = f"{name or 'run'}-{uuid.uuid4().hex[:12]}"
    return base.rstrip("/") + "/" + leaf


def kept_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` of the shared work space, the same one in every run with one ``spark.checkpoint.dir``."""
    return f"{work_dir(spark).rpartition('/')[0]}/{name}"


def job_store(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which the job ``name`` keeps what it made of the input at ``source``, from run to run.

    A folder may get new files and stays the same input; a single file that has
    been replaced is another one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    told = [source] if status.isDirectory() else [source, status.getModificationTime(), status.getLen()]
    return f"{kept_dir(spark, name)}-{hashlib.sha256(repr(told).encode()).hexdigest()[:12]}"


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as read back from a Parquet copy in a fresh folder of the shared work space.

    ``options`` go to the Parquet writer.

    Cuts lineage: later steps reread the copy instead of computing it again,
    whichever executors are lost.  The copy goes when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.options(**options).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
