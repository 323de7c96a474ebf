"""Entity graph checks, lookups on vertex properties, and links from events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.session import written

# Uniqueness constraints of the entity graph: (label, property).
UNIQUE_KEYS = [("IP", "address"), ("Asset", "asset_id")]
# The property that names an entity in events, and the type of a source address's edge to it.
EVENT_KEYS = {"IP": "address", "Asset": "hostname", "User": "username", "Attack": "technique_id"}
EDGE_TYPES = {"IP": "CONTACTED", "Asset": "REACHED", "User": "TRIED", "Attack": "USED"}
LINK = ["source_ip", "target_label", "target_key"]


def uniqueness_violations(vertices: DataFrame, constraints=UNIQUE_KEYS) -> DataFrame:
    """Key values held by more than one vertex of a label; missing or null keys are exempt."""
    rows = None
    for label, prop in constraints:
        part = vertices.where(F.col("label") == label).select(
            F.lit(label).alias("label"), F.lit(prop).alias("key_property"),
            F.col("props")[prop].alias("key_value"), "vertex_id") \
            .where(F.col("key_value").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("label", "key_property", "key_value").agg(
        F.count(F.lit(1)).alias("vertex_count"),
        F.array_sort(F.collect_list("vertex_id")).alias("vertex_ids")
    ).where(F.col("vertex_count") > 1)


def lookup_vertices(vertices: DataFrame, keys: list[tuple[str, str]], values: DataFrame) -> DataFrame:
    """Vertices whose ``(label, property)`` in ``keys`` equals a looked-up value.

    ``values`` holds ``(label, property, value)``; matching is exact and
    vertices lacking the property never match.  One semi-join on all three
    columns serves every key.
    """
    candidates = None
    for label, prop in keys:
        part = vertices.where(F.col("label") == label).select(
            "vertex_id", "label", F.lit(prop).alias("property"), F.col("props")[prop].alias("value")) \
            .where(F.col("value").isNotNull())
        candidates = part if candidates is None else candidates.unionByName(part)
    wanted = values.where(F.col("value").isNotNull()).distinct()
    return candidates.join(wanted, on=["label", "property", "value"], how="left_semi") \
        .select("vertex_id", "label", "property", "value")


def entity_links(events: DataFrame, techniques: DataFrame) -> DataFrame:
    """What each source address touched: addresses, assets, users and attack techniques.

    Events are counted per event type first, so that the technique lookup meets
    totals, not events.  Null targets give no link.
    """
    target = lambda label, column: F.struct(F.lit(label).alias("target_label"), F.col(column).alias("target_key"))
    touched = events.where(F.col("source_ip").isNotNull()).select("source_ip", "timestamp", F.explode(F.array(
        target("IP", "destination_ip"), target("Asset", "host"), target("User", "username"),
        target("Attack", "event_type"))).alias("t")).select("source_ip", "timestamp", "t.*")
    counted = touched.where(F.col("target_key").isNotNull()).groupBy(*LINK).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    named = techniques.groupBy(F.lit("Attack").alias("target_label"), F.col("event_type").alias("target_key")).agg(
        F.collect_set("technique_id").alias("names"))
    keys = F.when(F.col("target_label") == "Attack", F.col("names")).otherwise(F.array("target_key"))
    return counted.join(named, ["target_label", "target_key"], "left") \
        .select("source_ip", "target_label", F.explode(keys).alias("target_key"), "n", "first", "last") \
        .groupBy(*LINK).agg(F.sum("n").alias("event_count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def with_vertices(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the smallest vertex id of both ends of each link; null where the graph has no such entity."""
    ids = _keyed(vertices).groupBy("label", "key").agg(F.min("vertex_id").alias("id"))
    source = ids.where(F.col("label") == "IP").select(F.col("key").alias("source_ip"), F.col("id").alias("source_vertex"))
    target = ids.select(F.col("label").alias("target_label"), F.col("key").alias("target_key"), F.col("id").alias("target_vertex"))
    return links.join(source, "source_ip", "left").join(target, ["target_label", "target_key"], "left")


def _of_label(values: dict[str, str], label: str) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(label)]


def _keyed(vertices: DataFrame) -> DataFrame:
    return vertices.select("vertex_id", "label", F.col("props")[_of_label(EVENT_KEYS, "label")].alias("key")).where("key is not null")


def graph_additions(links: DataFrame, vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vertices and edges that a graph lacks to hold ``links``; none once they have been added.

    ``links`` come from ``with_vertices``.  New ids lie above every id that a
    vertex has or an edge names, and are written before edges refer to them.
    """
    end = lambda label, key, vertex: F.struct(label.alias("label"), F.col(key).alias("key"), F.col(vertex).alias("id"))
    ends = links.select(F.explode(F.array(end(F.lit("IP"), "source_ip", "source_vertex"),
                                          end(F.col("target_label"), "target_key", "target_vertex"))).alias("e")).select("e.*")
    named = vertices.select("vertex_id").union(edges.select(F.explode(F.array("src_id", "dst_id"))))
    last = named.agg(F.coalesce(F.max("vertex_id"), F.lit(0))).first()[0]
    added = written(ends.where("id is null").select("label", "key").distinct().select(
        (F.monotonically_increasing_id() + last + 1).alias("vertex_id"), "label",
        F.create_map(_of_label(EVENT_KEYS, "label"), F.col("key")).alias("props")), "new-vertices")
    linked = with_vertices(links.select(*LINK), vertices.select("vertex_id", "label", "props").unionByName(added)).select(
        F.col("source_vertex").alias("src_id"), F.col("target_vertex").alias("dst_id"), _of_label(EDGE_TYPES, "target_label").alias("type"))
    return added, linked.join(edges, ["src_id", "dst_id", "type"], "left_anti")
