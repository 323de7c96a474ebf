"""Per-event context: related events, history, network placement, host metrics.

Per-address work is split by time so that one very busy address does not
land in a single task: sliding-window counts partition by address and lookback
bucket, and history is computed on daily aggregates before it meets the
events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.ip import cidr_bounds, ipv4_to_long
from honeyflow.operators.lookup import disjoint_ranges, lookup_join, pieces_bound

MICROS = 1_000_000


def related_events(events: DataFrame, lookback_s: int = 3600) -> DataFrame:
    """Count and distinct types of the same address's events in ``[t - lookback, t)``.

    Time is cut into buckets one lookback ``L`` wide, so an event's frame
    spans its own bucket ``b`` and the one before.

    * Count: within a partition of ``(source_ip, b)`` holding bucket ``b`` and a
      context copy of bucket ``b - 1``, the count is ``#(< t) - #(< t - L)``, two
      running counts over unbounded-preceding frames, so the work is linear
      in the partition, not frame times rows.
    * Types: type ``X`` occurs in the frame exactly when ``t <= max_X(b - 1) + L``
      or ``t > min_X(b)``.  A summary per ``(source_ip, bucket, type)`` (partial
      aggregation, so a busy address is reduced before the shuffle) is packed
      into one row per ``(source_ip, b)`` and joined to each event once.

    Events without an address or time have no related events.
    """
    L = lookback_s * MICROS
    us = F.unix_micros("timestamp")
    base = events.select("event_key", "source_ip", "timestamp", "event_type", us.alias("us"),
                         F.floor(us / F.lit(L)).cast("bigint").alias("b"))
    known = base.where(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())

    copies = F.array(F.struct(F.col("b").alias("pb"), F.lit(True).alias("target")),
                     F.struct((F.col("b") + 1).alias("pb"), F.lit(False).alias("target")))
    rows = known.select("event_key", "source_ip", "timestamp", "us", F.inline(copies))
    before = Window.partitionBy("source_ip", "pb").orderBy("us")
    counted = rows.select(
        "event_key", "source_ip", "timestamp", "us", F.col("pb").alias("b"), "target",
        (F.count(F.lit(1)).over(before.rangeBetween(Window.unboundedPreceding, -1))
         - F.count(F.lit(1)).over(before.rangeBetween(Window.unboundedPreceding, -L - 1)))
        .alias("related_count")).where("target").drop("target")

    per_type = known.where(F.col("event_type").isNotNull()) \
        .groupBy("source_ip", "b", "event_type") \
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    marks = per_type.select("source_ip", "b", F.struct(
        F.col("event_type").alias("t"), F.col("first_us").alias("since"),
        F.lit(None).cast("bigint").alias("until")).alias("m")).unionByName(
        per_type.select("source_ip", (F.col("b") + 1).alias("b"), F.struct(
            F.col("event_type").alias("t"), F.lit(None).cast("bigint").alias("since"),
            (F.col("last_us") + L).alias("until")).alias("m")))
    packed = marks.groupBy("source_ip", "b").agg(F.collect_list("m").alias("marks"))

    joined = counted.join(packed, ["source_ip", "b"], "left")
    t = F.col("us")
    active = F.filter(F.coalesce("marks", F.array().cast(packed.schema["marks"].dataType)),
                      lambda m: (m["since"].isNotNull() & (t > m["since"]))
                      | (m["until"].isNotNull() & (t <= m["until"])))
    found = joined.select(
        "event_key", "source_ip", "timestamp", F.col("related_count").cast("bigint"),
        F.array_sort(F.array_distinct(F.transform(active, lambda m: m["t"]))).alias("related_types"))
    rest = base.where(F.col("source_ip").isNull() | F.col("timestamp").isNull()).select(
        "event_key", "source_ip", "timestamp", F.lit(0).cast("bigint").alias("related_count"),
        F.array().cast("array<string>").alias("related_types"))
    return found.unionByName(rest)


def historical_patterns(events: DataFrame) -> DataFrame:
    """The address's event count, active days and first day on earlier UTC days.

    Events are first reduced to one row per address and day; the cumulative
    window then runs over days (bounded per address), and the result joins
    back on ``(source_ip, date)``.
    """
    dated = events.select("event_key", "source_ip", F.to_date("timestamp").alias("date"))
    daily = dated.where(F.col("source_ip").isNotNull() & F.col("date").isNotNull()) \
        .groupBy("source_ip", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("source_ip").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "source_ip", "date",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("prior_event_count"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("prior_active_days"),
        F.min("date").over(w).alias("first_seen_date"))
    joined = dated.join(history, on=["source_ip", "date"], how="left")
    return joined.select(
        "event_key", "source_ip",
        F.coalesce("prior_event_count", F.lit(0)).cast("bigint").alias("prior_event_count"),
        F.coalesce("prior_active_days", F.lit(0)).cast("bigint").alias("prior_active_days"),
        "first_seen_date")


def subnet_placement(addresses: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Most specific topology subnet of each address, with its firewalls and honeypots.

    ``addresses`` has one column ``address``.  Subnets are resolved into
    disjoint ranges (longest prefix, then smallest vertex id) before the
    lookup, so each address joins at most one subnet.
    """
    subnets = vertices.where(F.col("label") == "Subnet").select(
        F.col("vertex_id").alias("subnet_id"), F.col("props")["name"].alias("subnet_name"),
        F.col("props")["cidr"].alias("subnet_cidr"))
    lo, hi, prefix = cidr_bounds(F.col("subnet_cidr"))
    ranges = subnets.select("*", lo.alias("_lo"), hi.alias("_hi"), prefix.alias("_prefix"))
    pieces = disjoint_ranges(ranges, "_lo", "_hi", order=[-F.col("_prefix"), F.col("subnet_id")],
                             payload=["subnet_id"])
    placed = lookup_join(addresses, ipv4_to_long(F.col("address")), pieces,
                         pieces_bound(ranges, "_lo", "_hi"))

    named = vertices.select("vertex_id", "label", F.col("props")["name"].alias("name"))
    firewalls = edges.where(F.col("type") == "PROTECTED_BY") \
        .join(named.where(F.col("label") == "Firewall"), F.col("dst_id") == F.col("vertex_id")) \
        .groupBy(F.col("src_id").alias("subnet_id")) \
        .agg(F.array_sort(F.collect_set("name")).alias("firewalls"))
    honeypots = edges.where(F.col("type") == "DEPLOYED_IN") \
        .join(named.where(F.col("label") == "Honeypot"), F.col("src_id") == F.col("vertex_id")) \
        .groupBy(F.col("dst_id").alias("subnet_id")) \
        .agg(F.array_sort(F.collect_set("name")).alias("honeypots"))
    info = subnets.join(firewalls, "subnet_id", "left").join(honeypots, "subnet_id", "left")
    empty = F.array().cast("array<string>")
    out = placed.join(info, "subnet_id", "left")
    return out.select(
        "address", "subnet_id", "subnet_name", "subnet_cidr",
        F.when(F.col("subnet_id").isNotNull(), F.coalesce("firewalls", empty)).otherwise(empty)
        .alias("firewalls"),
        F.when(F.col("subnet_id").isNotNull(), F.coalesce("honeypots", empty)).otherwise(empty)
        .alias("honeypots"))


SNAPSHOT_FIELDS = ["cpu_percent", "memory_percent", "disk_percent", "load_average"]


def snapshot_intervals(snapshots: DataFrame, tolerance_s: int) -> DataFrame:
    """Each host snapshot as the interval of event times it answers.

    A snapshot at ``ts`` is the latest one at or before an event time ``t``
    within the tolerance when ``ts <= t < next_ts`` and ``t <= ts + tolerance``.
    Snapshots sharing a time keep the highest CPU, then memory.  Returns
    ``host, bucket, lo, hi`` (inclusive microseconds) cut at buckets one
    tolerance wide, plus the snapshot fields.
    """
    tol = tolerance_s * MICROS
    best = snapshots.groupBy("host", "ts").agg(
        F.max_by(F.struct(*SNAPSHOT_FIELDS), F.struct("cpu_percent", "memory_percent")).alias("s"))
    w = Window.partitionBy("host").orderBy("ts")
    us = F.unix_micros("ts")
    nxt = F.unix_micros(F.lead("ts").over(w))
    spans = best.select("host", F.col("ts").alias("snapshot_ts"), "s", us.alias("lo"),
                        F.least(F.coalesce(nxt - 1, us + tol), us + tol).alias("hi"))
    bucket = F.explode(F.sequence(F.floor(F.col("lo") / tol).cast("bigint"),
                                  F.floor(F.col("hi") / tol).cast("bigint")))
    return spans.select("host", bucket.alias("bucket"), "lo", "hi", "snapshot_ts",
                        *[F.col(f"s.{c}").alias(c) for c in SNAPSHOT_FIELDS])


def attach_snapshots(events: DataFrame, snapshots: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """As-of join: the host's latest snapshot at most ``tolerance`` before each event.

    An equi-join on ``(host, bucket)`` plus an interval test; the intervals
    are disjoint per host, so every event gets at most one snapshot and no
    aggregation follows the join.
    """
    tol = tolerance_s * MICROS
    spans = snapshot_intervals(snapshots, tolerance_s)
    probe = events.withColumn("_us", F.unix_micros("timestamp")) \
        .withColumn("_bucket", F.floor(F.col("_us") / tol).cast("bigint"))
    joined = probe.join(
        spans.withColumnRenamed("host", "_shost"),
        on=(F.col("host") == F.col("_shost")) & (F.col("_bucket") == F.col("bucket"))
        & (F.col("_us") >= F.col("lo")) & (F.col("_us") <= F.col("hi")), how="left")
    return joined.drop("_us", "_bucket", "_shost", "bucket", "lo", "hi")
