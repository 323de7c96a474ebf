"""Which networks events come from, each at the size that explains them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.ip import ipv4_to_long
from honeyflow.session import written

LONGEST, SHORTEST = 32, 8  # prefix lengths
SCHEMA = "network string, own_events bigint, event_count bigint, address_count bigint, first_seen timestamp, last_seen timestamp"


def heavy_networks(events: DataFrame, percent: int = 1) -> DataFrame:
    """Networks with at least ``percent`` of all events (``source_ip``, ``timestamp``) of their own.

    An event is a network's own unless a reported network within it holds the
    event.  Events are counted by address first, and every address then adds its
    counts to each network around it.  Of the networks of one length, at most
    ``100 / percent`` can hold ``percent`` of all events, so the few that do are
    compared on the driver.  Events without a valid IPv4 source are left out.
    """
    addresses = written(events.select(ipv4_to_long(F.col("source_ip")).alias("address"), "timestamp")
                        .where(F.col("address").isNotNull()).groupBy("address")
                        .agg(F.count("*").alias("events"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")),
                        "addresses")
    total = addresses.agg(F.sum("events")).first()[0] or 0
    size = F.expr("shiftleft(1L, 32 - length)")
    networks = addresses.withColumn("length", F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)))) \
        .groupBy("length", (F.col("address") - F.pmod("address", size)).alias("start")) \
        .agg(F.sum("events").alias("events"), F.count("*").alias("addresses"), F.min("first").alias("first"), F.max("last").alias("last"))
    heavy = networks.where(100 * F.col("events") >= percent * total).collect()
    return events.sparkSession.createDataFrame(_explaining(heavy, percent * total), SCHEMA)


def _explaining(heavy: list, least: int) -> list[tuple]:
    """The networks to report, longest prefix first; ``least`` is in hundredths of events."""
    reported, covered = [], {}  # covered: events in reported networks, by the widest of these so far
    for net in sorted(heavy, key=lambda n: (-n["length"], n["start"])):
        end = net["start"] + (1 << 32 - net["length"])
        inside = [start for start in covered if net["start"] <= start < end]
        own = net["events"] - sum(covered[start] for start in inside)
        if 100 * own >= least:
            for start in inside:
                del covered[start]
            covered[net["start"]] = net["events"]
            dotted = ".".join(str(b) for b in net["start"].to_bytes(4, "big"))
            reported.append((f"{dotted}/{net['length']}", own, net["events"], net["addresses"], net["first"], net["last"]))
    return reported
