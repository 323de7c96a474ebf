"""Reading the input tables.

Every table is one Parquet dataset named ``<base>/<name>.parquet``.  Jobs
select their columns and filter early so that Spark prunes the scan and pushes
the predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from honeyflow.session import configure

LOG_LINES = "log_lines"
TOPIC_MESSAGES = "topic_messages"
METRIC_SAMPLES = "metric_samples"
HOST_METRICS = "host_metrics"
PORT_PROBES = "port_probes"
PROCESS_SAMPLES = "process_samples"
GEO_BLOCKS = "geo_blocks"
REPUTATION_CIDRS = "reputation_cidrs"
TECHNIQUE_MAP = "technique_map"
GRAPH_VERTICES = "graph_vertices"
GRAPH_EDGES = "graph_edges"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; also applies the session settings the jobs need."""
    configure(spark)
    return spark.read.parquet(table_path(base, name))
