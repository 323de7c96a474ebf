"""Rule-based triage: analysis, planned actions, alerts and training records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.severity import rank_name, severity_rank
from honeyflow.functions.text import py_str


def triage(severity: Column) -> tuple[Column, Column, Column]:
    """(threat_level, confidence, priority) from a severity name, case-insensitive.

    high or critical give (high, 0.6, high); medium gives (medium, 0.6,
    medium); anything else, null included, gives (low, 0.4, medium).
    """
    s = F.lower(severity)
    high = F.coalesce(s.isin("high", "critical"), F.lit(False))
    medium = F.coalesce(s == "medium", F.lit(False))
    level = F.when(high, "high").when(medium, "medium").otherwise("low")
    confidence = F.when(high | medium, F.lit(0.6)).otherwise(F.lit(0.4))
    priority = F.when(high, "high").otherwise("medium")
    return level, confidence, priority


def investigate_description(event_type: Column, source_ip: Column) -> Column:
    """The agent's one recommendation text; nulls print as ``None``."""
    return F.concat(F.lit("Investigate event "), py_str(event_type), F.lit(" from "),
                    py_str(source_ip))


def analyse(df: DataFrame, severity: Column, category: Column, event_type_text: Column,
            source_ip: Column) -> DataFrame:
    """Add the analysis and its single pending ``investigate`` action.

    Adds ``threat_level, confidence, attack_category, action_type, priority,
    description, automated, status, auto_response``.
    """
    level, confidence, priority = triage(severity)
    return df.select(
        "*", level.alias("threat_level"), confidence.alias("confidence"),
        category.alias("attack_category"), F.lit("investigate").alias("action_type"),
        priority.alias("priority"),
        investigate_description(event_type_text, source_ip).alias("description"),
        F.lit(False).alias("automated"),
        F.lit(False).alias("auto_response"))


def complete_actions(df: DataFrame) -> DataFrame:
    """Mark actions completed where the analysis asks for an automatic response."""
    return df.withColumn("status", F.when(F.col("auto_response"), "completed").otherwise("pending")) \
        .withColumn("completed_at", F.when(F.col("auto_response"), F.col("created_at"))
                    .cast("timestamp"))


def action_id(event_ref: Column, position: Column) -> Column:
    """Stable, unique action id from the event reference and action position."""
    return F.sha2(F.concat(event_ref, F.lit("#"), position.cast("string")), 256)


def top_severity(levels_text: Column) -> Column:
    """Highest known severity among comma-separated names; null when none is known."""
    ranks = F.transform(F.split(levels_text, ","), lambda x: severity_rank(x))
    best = F.array_max(F.filter(ranks, lambda r: r.isNotNull()))
    return rank_name(best)
