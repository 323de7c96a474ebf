"""Severity rules shared by the producers, the agent and the rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity names in rank order, lowest first.
SEVERITY_ORDER = ["info", "low", "medium", "high", "critical"]

# Cowrie event ids rated by the honeypot producer.
COWRIE_HIGH = ["cowrie.login.success", "cowrie.command.input"]
COWRIE_MEDIUM = ["cowrie.login.failed"]

# Firewall actions rated by the firewall producer.
FIREWALL_MEDIUM = ["deny", "drop", "block"]
FIREWALL_LOW = ["allow", "permit"]


def honeypot_severity(eventid: Column) -> Column:
    e = F.lower(eventid)
    return (F.when(e.isin(*COWRIE_HIGH), "high")
            .when(e.isin(*COWRIE_MEDIUM), "medium")
            .otherwise("low"))


def firewall_severity(action: Column) -> Column:
    a = F.lower(action)
    return (F.when(a.isin(*FIREWALL_MEDIUM), "medium")
            .when(a.isin(*FIREWALL_LOW), "low")
            .otherwise("info"))


def threat_level(severity: Column) -> Column:
    """The agent's threat level: high or critical give high, medium medium, else low."""
    s = F.lower(severity)
    return (F.when(s.isin("high", "critical"), "high")
            .when(s == "medium", "medium")
            .otherwise("low"))


def severity_rank(severity: Column) -> Column:
    """0 (info) to 4 (critical) for a lower-cased, trimmed name; null when unknown."""
    s = F.trim(F.lower(severity))
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(s == name, F.lit(rank)).otherwise(expr)
    return expr


def rank_name(rank: Column) -> Column:
    """Inverse of ``severity_rank``; null for a null rank."""
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(rank == i, F.lit(name)).otherwise(expr)
    return expr


def is_threat(severity: Column) -> Column:
    """Medium, high or critical after lower-casing and trimming."""
    return F.coalesce(severity_rank(severity) >= 2, F.lit(False))
