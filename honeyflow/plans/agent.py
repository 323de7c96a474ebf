"""Burst correlation over the bus and the rule-based security agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.functions import jsonv as J
from honeyflow.operators import documents as D
from honeyflow.operators import agent as A
from honeyflow.operators.correlate import correlate_bursts
from honeyflow.operators.triage import action_id, top_severity, triage
from honeyflow.sources.tables import TOPIC_MESSAGES, load

BURST_TOPIC = "honeypot-cowrie"


def burst_input(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """honeypot-cowrie records as (timestamp, source_ip, event_type, severity), after their identity.

    With ``distinct=False`` redelivered copies stay, for ``burst_stream`` to drop.
    """
    docs = D.decode_messages(messages, [BURST_TOPIC], distinct=distinct).where(F.col("reject_reason").isNull())
    fields = J.Fields(["timestamp", "source_ip", "event_type", "severity"], typed=[])
    staged = fields.extract(docs, F.col("v"))
    return staged.select(
        *D.IDENTITY, J.iso_timestamp(fields["timestamp"].scalar_text).alias("timestamp"),
        fields["source_ip"].scalar_text.alias("source_ip"),
        fields["event_type"].scalar_text.alias("event_type"),
        fields["severity"].scalar_text.alias("severity"))


def bursts(messages: DataFrame, window: str = "5 minutes", threshold: int = 10) -> DataFrame:
    return correlate_bursts(burst_input(messages), window=window, threshold=threshold)


def burst_correlator(spark: SparkSession, base: str) -> DataFrame:
    """Source addresses with more than 10 honeypot events in a 5-minute tumbling window."""
    return bursts(load(spark, base, TOPIC_MESSAGES))


def agent_inputs(messages: DataFrame) -> DataFrame:
    """Bursts and health snapshots as the agent reads them, fields by name."""
    snaps = D.decode_messages(messages, [D.HEALTH_TOPIC]).where(F.col("reject_reason").isNull())
    return A.burst_inputs(bursts(messages)).unionByName(A.snapshot_inputs(snaps))


def agent_events(messages: DataFrame) -> DataFrame:
    """Every burst and snapshot with its analysis, action and reputation."""
    return A.analysed(agent_inputs(messages))


SECURITY_AGENT_COLUMNS = [
    "event_source", "event_ref", "created_at", "threat_level", "confidence", "attack_category",
    "action_type", "priority", "description", "automated", "status", "reputation",
    "reputation_categories", "reputation_confidence",
]


def security_agent(spark: SparkSession, base: str) -> DataFrame:
    """Triage of every burst and health snapshot with one pending investigate action."""
    return agent_events(load(spark, base, TOPIC_MESSAGES)).select(*SECURITY_AGENT_COLUMNS)


def planned_actions(spark: SparkSession, base: str) -> DataFrame:
    """The agent's actions flattened, one row per planned action."""
    ev = agent_events(load(spark, base, TOPIC_MESSAGES))
    position = F.lit(0)
    return ev.select(
        action_id(F.col("event_ref"), position).alias("action_id"), "event_ref",
        position.alias("position"), F.col("action_type").alias("type"), "priority",
        "description", "automated", "status", "created_at", "completed_at")


def training_records(spark: SparkSession, base: str) -> DataFrame:
    """Each triaged event with its analysis filed under ``ml-training-yyyy-MM``."""
    return A.training_rows(agent_events(load(spark, base, TOPIC_MESSAGES)))


def alerts(messages: DataFrame, min_level: str = "low") -> DataFrame:
    """The alert the agent publishes for every event: ``{ts, threat_level, analysis, actions}``."""
    return A.alert_records(agent_events(messages), min_level)


def burst_triage_promoted(spark: SparkSession, base: str) -> DataFrame:
    """Bursts triaged on their top severity and attack types."""
    b = bursts(load(spark, base, TOPIC_MESSAGES))
    top = top_severity(F.col("severity_levels"))
    staged = b.select("*", top.alias("top_severity"))
    level, confidence, priority = triage(F.col("top_severity"))
    return staged.select(
        "window_start", "source_ip", "event_count", "top_severity",
        level.alias("threat_level"), confidence.alias("confidence"),
        F.col("attack_types").alias("attack_category"), priority.alias("priority"),
        F.concat(F.lit("Investigate event "), F.coalesce("attack_types", F.lit("None")),
                 F.lit(" from "), F.coalesce("source_ip", F.lit("None"))).alias("description"))


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "burst_correlator",
    "security_agent",
    "planned_actions",
    "training_records",
    "burst_triage_promoted",
]
