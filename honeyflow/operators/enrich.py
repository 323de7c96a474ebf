"""Location and reputation enrichment by address range lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.ip import cidr_bounds, in_private_agent_ranges, ipv4_to_long
from honeyflow.operators.lookup import disjoint_ranges, lookup_join, pieces_bound

GEO_PAYLOAD = ["country", "city", "latitude", "longitude"]


class RangeTable:
    """A lookup table resolved into disjoint pieces, with a bound on their number."""

    def __init__(self, pieces: DataFrame, rows_bound: int):
        self.pieces = pieces
        self.rows_bound = rows_bound

    def join(self, df: DataFrame, key: Column) -> DataFrame:
        return lookup_join(df, key, self.pieces, self.rows_bound)


def geo_table(geo_blocks: DataFrame) -> RangeTable:
    """Address blocks, overlaps resolved to the narrowest block (then lowest start)."""
    pieces = disjoint_ranges(
        geo_blocks, "ip_lo", "ip_hi",
        order=[F.col("ip_hi") - F.col("ip_lo"), F.col("ip_lo")],
        payload=GEO_PAYLOAD)
    return RangeTable(pieces, pieces_bound(geo_blocks, "ip_lo", "ip_hi"))


def place_table(geo_blocks: DataFrame) -> RangeTable:
    """Coordinates by address block; blocks that lack one are left out, and the narrowest block wins."""
    known = geo_blocks.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pieces = disjoint_ranges(known, "ip_lo", "ip_hi", payload=["latitude", "longitude"],
                             order=[F.col("ip_hi") - F.col("ip_lo"), F.col("ip_lo"), F.col("latitude"), F.col("longitude")])
    return RangeTable(pieces, pieces_bound(known, "ip_lo", "ip_hi"))


def enrich_geo(df: DataFrame, ip_col: str, geo: RangeTable) -> DataFrame:
    """Add ``geolocation`` for a valid IPv4 address inside a block.

    A missing coordinate becomes 0.0; no block or no valid address gives null.
    """
    pieces = RangeTable(geo.pieces.withColumn("_geo_hit", F.lit(True)), geo.rows_bound)
    joined = pieces.join(df, ipv4_to_long(F.col(ip_col)))
    found = F.col("_geo_hit").isNotNull()
    location = F.when(found, F.struct(
        F.col("country"), F.col("city"),
        F.coalesce(F.col("latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(0.0)).alias("longitude")))
    return joined.withColumn("geolocation", location).drop(*GEO_PAYLOAD, "_geo_hit")


def add_country(df: DataFrame, ip_col: str, geo: RangeTable) -> DataFrame:
    """Add ``country`` of the block containing the IPv4 address in ``ip_col``."""
    slim = RangeTable(geo.pieces.select("bucket", "lo", "hi", F.col("country").alias("_country")),
                      geo.rows_bound)
    return slim.join(df, ipv4_to_long(F.col(ip_col))).withColumnRenamed("_country", "country")


def reputation_table(cidrs: DataFrame) -> RangeTable:
    """Valid IPv4 CIDR rules; the winner is the lowest priority, longest prefix, cidr text."""
    lo, hi, prefix = cidr_bounds(F.col("cidr"))
    rules = cidrs.select("priority", "cidr", F.col("reputation").alias("_rep"),
                         F.col("categories").alias("_cats"), F.col("confidence").alias("_conf"),
                         F.col("cidr").alias("_cidr"),
                         lo.alias("_rlo"), hi.alias("_rhi"), prefix.alias("_prefix"))
    pieces = disjoint_ranges(
        rules, "_rlo", "_rhi",
        order=[F.col("priority"), -F.col("_prefix"), F.col("cidr")],
        payload=["_rep", "_cats", "_conf", "_cidr"])
    return RangeTable(pieces, pieces_bound(rules, "_rlo", "_rhi"))


def lookup_reputation(df: DataFrame, ip_col: str, table: RangeTable) -> DataFrame:
    """Add ``reputation, categories, confidence, matched_cidr`` of the winning rule.

    An invalid address or no match gives ``('unknown', [], 0.0, null)``.
    """
    joined = table.join(df, ipv4_to_long(F.col(ip_col)))
    hit = F.col("_cidr").isNotNull()
    return joined.select(
        *[c for c in df.columns],
        F.when(hit, F.col("_rep")).otherwise(F.lit("unknown")).alias("reputation"),
        F.when(hit, F.col("_cats")).otherwise(F.array().cast("array<string>")).alias("categories"),
        F.when(hit, F.col("_conf")).otherwise(F.lit(0.0)).alias("confidence"),
        F.col("_cidr").alias("matched_cidr"))


def agent_reputation(ip: Column) -> tuple[Column, Column, Column]:
    """The agent's built-in reputation: its two internal ranges, else unknown."""
    inside = in_private_agent_ranges(ip)
    return (F.when(inside, F.lit("suspicious")).otherwise(F.lit("unknown")),
            F.when(inside, F.array(F.lit("internal"))).otherwise(F.array().cast("array<string>")),
            F.when(inside, F.lit(0.7)).otherwise(F.lit(0.0)))
