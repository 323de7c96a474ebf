"""Standing ingest and agent jobs as Structured Streaming queries.

Each job is a ``foreachBatch`` around the batch operators: a micro-batch is
parsed, enriched and written to its own ``batch_id=<n>`` folder (accepted
records and quarantined rejects alike), so a batch replayed after a restart
overwrites its own output and the checkpoint makes the job resume where it
stopped.  Redelivered bus messages are told by a ledger of the offsets taken so
far, however late a copy or a first delivery arrives.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from honeyflow.operators import agent as A
from honeyflow.operators import documents as D
from honeyflow.operators import normalize as N
from honeyflow.operators.correlate import BURST_COLUMNS, correlate_bursts
from honeyflow.operators.enrich import RangeTable, add_country, enrich_geo
from honeyflow.session import written
from honeyflow.sources.archive import store_documents
from honeyflow.sources.landing import number_lines
from honeyflow.sources.ledger import OffsetLedger
from honeyflow.sources.search import index_files
from honeyflow.sources.sinks import archive_all, route_records
from honeyflow.sources.streams import to_topic_records


def _folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def cowrie_producer_stream(lines: DataFrame, geo: RangeTable, topic_path: str, quarantine_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Landed cowrie lines to keyed honeypot-cowrie records; rejects to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = N.parse_cowrie(number_lines(batch)).persist()
        events = N.with_msg_key(enrich_geo(parsed.where(F.col("reject_reason").isNull()),
                                           "source_ip", geo))
        N.honeypot_records(events).write.mode("overwrite").parquet(_folder(topic_path, batch_id))
        N.line_rejects(parsed, "cowrie_producer").write.mode("overwrite") \
            .parquet(_folder(quarantine_path, batch_id))
        parsed.unpersist()
    return _start(lines, handle, checkpoint, available_now)


def firewall_producer_stream(lines: DataFrame, topic_path: str, quarantine_path: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Landed Palo Alto syslog lines to firewall-paloalto records; rejects to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = N.parse_firewall(number_lines(batch)).persist()
        N.firewall_records(parsed.where(F.col("reject_reason").isNull())).write.mode("overwrite").parquet(_folder(topic_path, batch_id))
        N.line_rejects(parsed, "firewall_producer").write.mode("overwrite") \
            .parquet(_folder(quarantine_path, batch_id))
        parsed.unpersist()
    return _start(lines, handle, checkpoint, available_now)


def topic_archiver_stream(messages: DataFrame, archive_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Archive each source-topic message once, filed by topic and month.

    A ledger of taken offsets in the checkpoint folder tells redelivered copies,
    whenever they arrive, so a batch never reads the archive, and no message is
    too late to be archived.  ``sources.archive.read_archive`` reads the result.
    """
    ledger = OffsetLedger(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch.where(F.col("topic").isin(*D.SOURCE_TOPICS)), batch_id) as fresh:
            decoded = D.decode_messages(fresh, D.SOURCE_TOPICS, keep_key=True, keep_value=True, distinct=False).persist()
            store_documents(decoded.where(F.col("reject_reason").isNull()), _folder(archive_path, batch_id))
            D.rejected(decoded, "topic_archiver").write.mode("overwrite").parquet(_folder(quarantine_path, batch_id))
            decoded.unpersist()
    return _start(messages, handle, checkpoint, available_now)


def canonical_events_stream(messages: DataFrame, geo: RangeTable, events_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Source-topic messages to the table of canonical events, each identity once, by the event's day."""
    ledger = OffsetLedger(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch.where(F.col("topic").isin(*D.SOURCE_TOPICS)), batch_id) as fresh:
            docs = D.decode_messages(fresh, D.SOURCE_TOPICS, distinct=False).where(F.col("reject_reason").isNull())
            add_country(D.canonical_from_documents(docs), "source_ip", geo).select(*D.CANONICAL_COLUMNS) \
                .withColumn("day", F.to_date("timestamp")) \
                .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(_folder(events_path, batch_id))
    return _start(messages, handle, checkpoint, available_now)


def template_stream(messages: DataFrame, family: str, store: str, text: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Type the documents of one family to their index template as they arrive, each identity once.

    Accepted documents go to ``documents`` in the ``store`` folder, by topic and
    month, and rejected ones to ``rejects``.  With ``text``, the words of that
    field go to the token index in ``tokens``.
    """
    topics, ledger = D.TEMPLATES[family][0], OffsetLedger(f"{store}/position")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch.where(F.col("topic").isin(*topics)), batch_id) as fresh:
            typed = D.conform_all(fresh, family, D.decode_messages(fresh, topics, keep_value=True, distinct=False)).persist()
            documents = _folder(f"{store}/documents", batch_id)
            typed.where("_failed is null").drop("_failed", "value").withColumn("month", F.date_format("timestamp", "yyyy.MM")) \
                .hint("rebalance", "topic", "month").write.mode("overwrite").partitionBy("topic", "month").parquet(documents)
            D.template_rejects(typed, f"conform_{family}_docs").write.mode("overwrite").parquet(_folder(f"{store}/rejects", batch_id))
            typed.unpersist()
        if text:
            stored = batch.sparkSession.read.schema(D.typed_schema(family)).parquet(documents)
            index_files(stored, text, _folder(f"{store}/tokens", batch_id))
    return _start(messages, handle, f"{store}/position", available_now)


def burst_stream(cowrie_records: DataFrame, delay: str = "10 minutes", window: str = "5 minutes",
                 threshold: int = 10) -> DataFrame:
    """Bursts over honeypot-cowrie records under an event-time watermark (append mode).

    ``cowrie_records`` holds ``burst_input`` rows, redelivered copies included.
    Windows are emitted once the watermark passes their end, and message
    identities are forgotten then too, so the state stays bounded.  Spark drops
    records that come later; ``repair_bursts`` makes up for them.
    """
    rows = cowrie_records.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return correlate_bursts(rows.dropDuplicates([*D.IDENTITY, "timestamp"]), window=window, threshold=threshold)


def repair_bursts(rerun: DataFrame, topic_path: str, since: datetime, until: datetime) -> None:
    """Publish the bursts that late records brought about or changed.

    ``rerun`` holds the bursts of a batch run over the messages since
    ``since``.  Those of windows from ``since`` that ended by ``until``, the
    stream's watermark, are compared with what the topic has; only new or
    changed ones are added, so a second repair adds nothing.
    """
    closed = rerun.where((F.col("window_start") >= F.lit(since)) & (F.col("window_end") <= F.lit(until)))
    published = A.bursts_from_records(rerun.sparkSession.read.parquet(topic_path))
    changed = closed.select(*BURST_COLUMNS).subtract(published.select(*BURST_COLUMNS))
    to_topic_records(written(changed, "late-bursts"), A.BURST_SOURCE, timestamp_format=A.BURST_TIME_FORMAT) \
        .write.mode("append").parquet(_folder(topic_path, -1))


def publish_bursts(bursts: DataFrame, topic_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Write closed bursts as JSON records to processed-security-events."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        to_topic_records(batch, A.BURST_SOURCE, timestamp_format=A.BURST_TIME_FORMAT) \
            .write.mode("overwrite").parquet(_folder(topic_path, batch_id))
    w = bursts.writeStream.outputMode("append").foreachBatch(handle) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def _file_agent_outputs(events: DataFrame, alerts_path: str, training_path: str, batch_id: int,
                        min_level: str) -> None:
    A.alert_records(events, min_level).write.mode("overwrite").parquet(_folder(alerts_path, batch_id))
    A.training_rows(events).write.mode("overwrite").partitionBy("index_name") \
        .parquet(_folder(training_path, batch_id))


def agent_burst_stream(burst_records: DataFrame, alerts_path: str, training_path: str,
                       checkpoint: str, min_level: str = "low",
                       available_now: bool = True) -> StreamingQuery:
    """Triage bursts read from processed-security-events records as they arrive.

    Alerts go to the alerts-critical folder and training records to their
    monthly ``ml-training`` index, one folder per micro-batch, so a replayed
    batch rewrites its alerts instead of repeating them.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = A.analysed(A.burst_inputs(A.bursts_from_records(batch))).persist()
        _file_agent_outputs(events, alerts_path, training_path, batch_id, min_level)
        events.unpersist()
    return _start(burst_records, handle, checkpoint, available_now)


def agent_snapshot_stream(messages: DataFrame, alerts_path: str, training_path: str,
                          checkpoint: str, min_level: str = "low",
                          available_now: bool = True) -> StreamingQuery:
    """Triage host health snapshots from enriched-events as they arrive (each identity once)."""
    ledger = OffsetLedger(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch.where(F.col("topic") == D.HEALTH_TOPIC), batch_id) as fresh:
            docs = D.decode_messages(fresh, [D.HEALTH_TOPIC], distinct=False).where(F.col("reject_reason").isNull())
            events = A.analysed(A.snapshot_inputs(docs)).persist()
            _file_agent_outputs(events, alerts_path, training_path, batch_id, min_level)
            events.unpersist()
    return _start(messages, handle, checkpoint, available_now)


def collector_stream(lines: DataFrame, archive_path: str, topics_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Parse, tag and route collected lines as they land.

    Every record is appended to the catch-all archive (JSON lines by tag and
    ingest date) and routed records to their topic folders, one folder per
    micro-batch so a replay after a restart rewrites its own output.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = N.collect_records(batch).persist()
        archive_all(records, _folder(archive_path, batch_id), "overwrite")
        route_records(records, _folder(topics_path, batch_id), "overwrite")
        records.unpersist()
    return _start(lines, handle, checkpoint, available_now)
