"""Archive, template typing and canonical events from the message bus."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.operators import documents as D
from honeyflow.operators.enrich import add_country, geo_table
from honeyflow.operators.pseudonyms import hide_addresses
from honeyflow.session import configure, job_store, kept_dir, work_dir, written
from honeyflow.sources.archive import COLUMNS, read_archive
from honeyflow.sources.search import matches, newest, search_text
from honeyflow.sources.sinks import write_canonical
from honeyflow.sources.streams import read_parquet_stream, read_stored
from honeyflow.sources.tables import GEO_BLOCKS, TOPIC_MESSAGES, load, table_path
from honeyflow.streaming.producers import canonical_events_stream, template_stream, topic_archiver_stream


def topic_archiver(spark: SparkSession, base: str) -> DataFrame:
    """Every source-topic message once, with bus metadata, filed under ``topic-yyyy.MM``.

    Runs the archive stream over what the topics hold and reads the archive.
    The stream's position stays, so another run archives only newer messages.
    """
    source = table_path(base, TOPIC_MESSAGES)
    store = job_store(configure(spark), "archive", source)
    topic_archiver_stream(read_parquet_stream(spark, source), f"{store}/documents", f"{store}/rejects",
                          f"{store}/position").awaitTermination()
    return read_archive(spark, f"{store}/documents").select(*COLUMNS)


SEARCHED = {"honeypot": "raw_log"}  # the templates' full-text fields


def document_store(spark: SparkSession, base: str, family: str) -> str:
    """Bring the typed documents of a family up to date; returns the folder that holds them, their rejects and token index."""
    source = table_path(base, TOPIC_MESSAGES)
    store = job_store(configure(spark), f"{family}-documents", source)
    template_stream(read_parquet_stream(spark, source), family, store, SEARCHED.get(family)).awaitTermination()
    return store


def typed_documents(spark: SparkSession, base: str, family: str) -> DataFrame:
    """The stored documents of a family, with the month of their time."""
    return read_stored(spark, f"{document_store(spark, base, family)}/documents", D.typed_schema(family))


def conform_honeypot_docs(spark: SparkSession, base: str) -> DataFrame:
    """Honeypot documents typed to the honeypot template; invalid ones go to the quarantine."""
    return typed_documents(spark, base, "honeypot").drop("month")


def conform_firewall_docs(spark: SparkSession, base: str) -> DataFrame:
    """Firewall documents typed to the firewall template; invalid ones go to the quarantine."""
    return typed_documents(spark, base, "firewall").drop("month")


def conform_siem_docs(spark: SparkSession, base: str) -> DataFrame:
    """SIEM documents typed to the SIEM template, nested indicators included; invalid ones go to the quarantine."""
    return typed_documents(spark, base, "siem").drop("month")


def typed_events(messages: DataFrame, topics: list[str] = D.SOURCE_TOPICS, also: tuple[str, ...] = ()) -> DataFrame:
    """Canonical events of some topics, without the country, which needs a location lookup."""
    docs = D.decode_messages(messages, topics).where(F.col("reject_reason").isNull())
    return D.canonical_from_documents(docs, also)


def canonical_events(messages: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """The canonical ``security_events`` table from bus messages and address blocks."""
    return add_country(typed_events(messages), "source_ip", geo_table(geo_blocks)).select(*D.CANONICAL_COLUMNS)


def canonical_table(spark: SparkSession, base: str) -> DataFrame:
    """The canonical events written once under the shared work folder and read back.

    Jobs that feed the events into several branches (self-joins, per-day
    summaries joined back, source and destination addresses) read this table
    instead of parsing the bus once per branch.  It is partitioned by month
    like the stored canonical table.
    """
    path = work_dir(spark, "canonical")
    write_canonical(canonical_events(load(spark, base, TOPIC_MESSAGES),
                                     load(spark, base, GEO_BLOCKS)), path)
    return spark.read.parquet(path).drop("month")


EVENTS = D.CANONICAL_SCHEMA + ", day date"


def event_table(spark: SparkSession, base: str) -> str:
    """Bring the table of canonical events up to date; returns the folder of the streams fed by it."""
    source = table_path(base, TOPIC_MESSAGES)
    store = job_store(configure(spark), "event-streams", source)
    canonical_events_stream(read_parquet_stream(spark, source), geo_table(load(spark, base, GEO_BLOCKS)),
                            f"{store}/events", f"{store}/position").awaitTermination()
    return store


def canonical_security_events(spark: SparkSession, base: str) -> DataFrame:
    """Honeypot, firewall and SIEM feeds as one typed event table with identity and country."""
    return canonical_events(load(spark, base, TOPIC_MESSAGES), load(spark, base, GEO_BLOCKS))


def archive_retention_by_index(spark: SparkSession, base: str, as_of: str = "2026-04-01T00:00:00Z",
                               days: int = 90) -> DataFrame:
    """Monthly indices of which every day is older than the retention policy, after dropping them.

    Files the messages in a monthly archive of its own, finds the expired
    indices there and drops their partitions as a whole.
    """
    path = work_dir(spark, "archive")
    docs = D.decode_messages(load(spark, base, TOPIC_MESSAGES), D.SOURCE_TOPICS, keep_key=True)
    D.with_metadata(docs.where(F.col("reject_reason").isNull())).select(
        "topic", F.date_format("timestamp", "yyyy.MM").alias("month"), "partition", "offset", "timestamp",
        F.col("key_text").alias("msg_key"), "document").write.partitionBy("topic", "month").parquet(path)
    archived = spark.read.option("basePath", path).parquet(path)
    expired = written(expired_indices(archived, as_of, days), "expired-indices")
    for topic, month in expired.select("topic", F.date_format("month", "yyyy.MM")).collect():
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/topic={topic}/month={month}")
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return expired


def expired_indices(archived: DataFrame, as_of: str, days: int) -> DataFrame:
    """Indices whose month ends at or before ``as_of`` less ``days``, with their documents counted."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    month = F.trunc("timestamp", "month")
    return archived.groupBy("topic", month.alias("month")).agg(
        F.count("*").alias("document_count"), F.max("timestamp").alias("last_message")) \
        .where(F.add_months("month", 1).cast("timestamp") <= cutoff) \
        .select(F.concat("topic", F.lit("-"), F.date_format("month", "yyyy.MM")).alias("index_name"),
                "topic", "month", "document_count", "last_message")


def siem_indicators(spark: SparkSession, base: str, indicator_type: str = "ip",
                    min_confidence: float = 0.8) -> DataFrame:
    """One row per SIEM indicator whose own type and confidence pass both filters."""
    docs = D.conform_documents(load(spark, base, TOPIC_MESSAGES), "siem")
    return docs.select("topic", "partition", "offset", "timestamp", "siem_vendor",
                       F.posexplode("indicators").alias("indicator_index", "ind")) \
        .where((F.col("ind.type") == indicator_type) & (F.col("ind.confidence") >= min_confidence)) \
        .select("topic", "partition", "offset", F.col("indicator_index").cast("int"),
                "timestamp", "siem_vendor", "ind.type", "ind.value", "ind.confidence")


# Search terms of the archive's full-text check.
DEFAULT_TERMS = ["wget", "busybox"]


def raw_log_search(spark: SparkSession, base: str, terms: list[str] | None = None) -> DataFrame:
    """Term search on archived honeypot ``raw_log``: any term equal to a token matches.

    Tokens are maximal runs of Unicode letters and digits, lower-cased.  Only
    files that hold a term are read.
    """
    store = document_store(spark, base, "honeypot")
    found = search_text(spark, f"{store}/documents", D.typed_schema("honeypot"), f"{store}/tokens", "raw_log", terms or DEFAULT_TERMS)
    return found.select("topic", "partition", "offset", "timestamp", "raw_log", "matched_terms")


def integration_smoke_search(spark: SparkSession, base: str, pattern: str = "honeypot-cowrie-*", size: int = 1) -> DataFrame:
    """Total hits in the honeypot indices that match ``pattern``, and the ``size`` newest documents, one row for each.

    Null times sort last; ties go to the lowest partition, then offset.  Without
    hits there is one row that says so.
    """
    total, found = newest(typed_documents(spark, base, "honeypot"), pattern, size)
    shown = ["partition", "offset", "timestamp", "source_ip", "severity", "raw_log"]
    return spark.range(1).select(F.lit(total).cast("bigint").alias("total_hits")).join(found.select(*shown), F.lit(True), "left")


PATTERNS = ["honeypot-*", "firewall-*", "siem-*"]


def archive_search(spark: SparkSession, base: str, patterns: list[str] | None = None, size: int = 10) -> DataFrame:
    """For every address that a SIEM reports: the total hits and the newest documents in each index pattern.

    Hits are ranked without their text, which only the returned ones fetch from the archive.
    """
    wanted = siem_indicators(spark, base).select(F.col("value").alias("address")).where("address is not null").distinct()
    key = F.split("event_key", ":")
    events = typed_events(load(spark, base, TOPIC_MESSAGES)).select(
        key[0].alias("topic"), key[1].cast("int").alias("partition"), key[2].cast("bigint").alias("offset"), "timestamp",
        F.concat(key[0], F.lit("-"), F.date_format("ingest_time", "yyyy.MM")).alias("index_name"),
        F.explode(F.array_distinct(F.array("source_ip", "destination_ip"))).alias("address"))
    matched = [F.when(matches(F.col("index_name"), p), F.lit(p)) for p in patterns or PATTERNS]
    hits = written(events.join(wanted, "address").withColumn("index_pattern", F.explode(F.array_compact(F.array(*matched)))), "hits")
    newest_first = Window.partitionBy("address", "index_pattern").orderBy(F.desc("timestamp"), "topic", "partition", "offset")
    top = hits.withColumn("hit_rank", F.row_number().over(newest_first)).where(F.col("hit_rank") <= size)
    totals = hits.groupBy("address", "index_pattern").agg(F.count("*").alias("total_hits"))
    stored = topic_archiver(spark, base).select("topic", "partition", "offset", "document")
    return top.join(totals, ["address", "index_pattern"]).join(stored, ["topic", "partition", "offset"]).select(
        "address", "index_pattern", "hit_rank", "total_hits", "index_name", "topic", "partition", "offset", "timestamp", "document")


SHARING_KEY = "honeyflow.sharing.key"


def sharing_key(spark: SparkSession) -> bytes:
    """The secret key of pseudonyms: the session's ``honeyflow.sharing.key``, else one drawn once and kept in the shared work space."""
    given = spark.conf.get(SHARING_KEY, None)
    if given is None:
        path = kept_dir(spark, "sharing-key")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            spark.createDataFrame([(secrets.token_hex(32),)], "key string").write.mode("overwrite").parquet(path)
        given = spark.read.schema("key string").parquet(path).first()["key"]
    return hashlib.blake2b(given.encode()).digest()


def shared_honeypot_logs(spark: SparkSession, base: str) -> DataFrame:
    """Honeypot documents for other researchers: addresses are pseudonyms that keep the network structure."""
    documents = conform_honeypot_docs(spark, base).select(
        "topic", "partition", "offset", "timestamp", "source_ip", "destination_ip", "destination_port", "attack_type", "severity", "raw_log")
    return hide_addresses(documents, sharing_key(spark), ["source_ip", "destination_ip"], "raw_log")


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "topic_archiver",
    "conform_honeypot_docs",
    "conform_firewall_docs",
    "conform_siem_docs",
    "canonical_security_events",
    "archive_retention_by_index",
    "siem_indicators",
    "raw_log_search",
    "integration_smoke_search",
    "archive_search",
    "shared_honeypot_logs",
]
