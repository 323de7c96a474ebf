"""The rule-based security agent: inputs, analysis, alerts and training records.

The agent reads bursts and host health snapshots by field name, triages each
into an analysis with one pending ``investigate`` action, publishes an alert
for every event and files the event with its analysis as a training record.
These functions take DataFrames of bursts or decoded snapshots, so batch jobs
and micro-batches of a stream share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.functions import jsonv as J
from honeyflow.operators.correlate import BURST_COLUMNS
from honeyflow.operators.enrich import agent_reputation
from honeyflow.operators.triage import action_id, analyse, complete_actions

BURST_SOURCE = "processed-security-events"
HEALTH_SOURCE = "enriched-events"
# Window times of a burst as written in its JSON document and its reference.
BURST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
BURST_SCHEMA = ("window_start timestamp, window_end timestamp, source_ip string, "
                "event_count bigint, severity_levels string, attack_types string")

INPUT_COLUMNS = ["event_source", "event_ref", "created_at", "source_ip", "severity",
                 "event_type_present", "event_type", "event_json"]


def burst_inputs(bursts: DataFrame) -> DataFrame:
    """Bursts as agent inputs; they carry no severity or event type."""
    ref = F.concat(F.date_format("window_start", BURST_TIME_FORMAT), F.lit("|"), F.col("source_ip"))
    return bursts.select(
        F.lit(BURST_SOURCE).alias("event_source"), ref.alias("event_ref"),
        F.col("window_end").alias("created_at"), "source_ip",
        F.lit(None).cast("string").alias("severity"),
        F.lit(False).alias("event_type_present"),
        F.lit(None).cast("string").alias("event_type"),
        F.to_json(F.struct(*BURST_COLUMNS), {"timestampFormat": BURST_TIME_FORMAT, "ignoreNullFields": "false"}).alias("event_json"))


def bursts_from_records(records: DataFrame) -> DataFrame:
    """Burst rows from their JSON bus records (``value`` column)."""
    parsed = F.from_json(F.col("value").cast("string"), BURST_SCHEMA,
                         {"timestampFormat": BURST_TIME_FORMAT})
    return records.select(parsed.alias("b")).select("b.*")


def snapshot_inputs(docs: DataFrame) -> DataFrame:
    """Decoded health snapshot documents (identity, broker ``timestamp``, ``v``) as agent inputs."""
    fields = J.Fields(["source_ip", "severity", "event_type"], typed=[])
    staged = fields.extract(docs, F.col("v"))
    return staged.select(
        F.lit(HEALTH_SOURCE).alias("event_source"),
        F.concat_ws(":", "topic", "partition", "offset").alias("event_ref"),
        F.col("timestamp").alias("created_at"),
        fields["source_ip"].scalar_text.alias("source_ip"),
        fields["severity"].scalar_text.alias("severity"),
        (~fields["event_type"].absent).alias("event_type_present"),
        fields["event_type"].scalar_text.alias("event_type"),
        F.to_json(F.col("v")).alias("event_json"))


def analysed(inputs: DataFrame) -> DataFrame:
    """Inputs with analysis, action state and the (unused by triage) reputation."""
    category = F.when(F.col("event_type_present"), F.col("event_type")).otherwise(F.lit("unknown"))
    out = analyse(inputs, F.col("severity"), category, F.col("event_type"), F.col("source_ip"))
    rep, cats, conf = agent_reputation(F.col("source_ip"))
    return complete_actions(out).select(
        "*", rep.alias("reputation"), cats.alias("reputation_categories"),
        conf.alias("reputation_confidence"))


# Threat levels in rank order, for an alert's minimum level.
LEVELS = ["low", "medium", "high"]


def alert_records(events: DataFrame, min_level: str = "low") -> DataFrame:
    """The alert for each analysed event: ``{ts, threat_level, analysis, actions}``.

    Every event is alerted by default; ``min_level`` keeps only events at or
    above a threat level.
    """
    allowed = LEVELS[LEVELS.index(min_level):]
    analysis = F.struct(
        "threat_level", "confidence", "attack_category",
        F.array(F.struct(F.col("action_type").alias("action"), "priority", "description",
                         "automated")).alias("recommendations"),
        "auto_response")
    actions = F.array(F.struct(
        action_id(F.col("event_ref"), F.lit(0)).alias("id"), F.col("action_type").alias("type"),
        "priority", "description", "automated", "status", "created_at", "completed_at"))
    return events.where(F.col("threat_level").isin(*allowed)).select(
        "event_ref", F.col("created_at").alias("ts"), "threat_level",
        analysis.alias("analysis"), actions.alias("actions"))


def training_rows(events: DataFrame) -> DataFrame:
    """Each analysed event filed under ``ml-training-yyyy-MM`` of its creation time."""
    return events.select(
        F.concat(F.lit("ml-training-"), F.date_format("created_at", "yyyy-MM")).alias("index_name"),
        "event_ref", "created_at", "event_json", "threat_level", "attack_category",
        F.lit(1).alias("action_count"))
