"""Message-bus records to archived documents, typed documents and events.

``decode_messages`` is the archive consumer's input side: one row per message
identity ``(topic, partition, offset)``, the value decoded as UTF-8 and parsed
as one JSON object.  The conform jobs type those documents to the three index
templates, and ``canonical_events`` unions all feeds into one event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions import jsonv as J
from honeyflow.functions.frames import computed_once
from honeyflow.functions.ip import is_ip
from honeyflow.functions.text import decode_utf8_lossy, decode_utf8_strict

HONEYPOT_TOPICS = ["honeypot-cowrie", "honeypot-dionaea", "honeypot-tpot"]
FIREWALL_TOPICS = ["firewall-paloalto", "firewall-fortinet", "firewall-pfsense"]
SIEM_TOPICS = ["siem-splunk", "siem-elastic", "siem-qradar"]
SOURCE_TOPICS = HONEYPOT_TOPICS + FIREWALL_TOPICS + SIEM_TOPICS
HEALTH_TOPIC = "enriched-events"

IDENTITY = ["topic", "partition", "offset"]

# JSON white space, which json.loads ignores around a document.
_JSON_WS = "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$"


def decode_messages(messages: DataFrame, topics: list[str], keep_key: bool = False,
                    keep_value: bool = False, distinct: bool = True) -> DataFrame:
    """One row per distinct message identity of ``topics``, parsed.

    Returns the identity, broker ``timestamp``, the parsed object ``v`` and
    ``reject_reason`` (null when accepted); ``key_text`` (UTF-8, empty as null)
    and the raw ``value`` only when asked for, so jobs that need neither do
    not read the key column or carry the bytes.  Redelivered copies are
    identical rows, so any one of them stands for the identity; the dedup
    aggregates map-side first.  Streams that drop copies themselves, behind a
    watermark, ask for all rows with ``distinct=False``.
    """
    picked = messages.where(F.col("topic").isin(*topics)) \
        .select(*IDENTITY, "timestamp", *(["key"] if keep_key else []), "value")
    picked = picked.dropDuplicates(IDENTITY) if distinct else picked
    text = decode_utf8_strict(F.col("value"))
    stripped = F.regexp_replace(text, _JSON_WS, "")
    extra = []
    if keep_key:
        key_text = decode_utf8_lossy(F.col("key"))
        extra.append(F.when(F.length(key_text) > 0, key_text).alias("key_text"))
    if keep_value:
        extra.append(F.col("value"))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(stripped.isNull(), "invalid_utf8")
              .when(F.length(stripped) == 0, "empty_value"))
    parsed = picked.select(*IDENTITY, "timestamp", *extra,
                           J.parse_object(stripped).alias("v"), reason.alias("_reason"))
    return computed_once(parsed.select(
        *[c for c in parsed.columns if c != "_reason"],
        F.coalesce(F.col("_reason"), F.when(F.col("v").isNull(), F.lit("not_json_object")))
        .alias("reject_reason")))


def with_metadata(docs: DataFrame) -> DataFrame:
    """Set ``kafka_metadata`` on each parsed document, replacing any earlier one."""
    meta = F.to_variant_object(F.struct(
        F.col("topic").alias("topic"), F.col("partition").alias("partition"),
        F.col("offset").alias("offset"), F.col("key_text").alias("key")))
    entries = F.map_filter(J.object_entries(F.col("v")), lambda k, _: k != "kafka_metadata")
    return docs.withColumn(
        "document", F.to_json(F.map_concat(entries, F.create_map(F.lit("kafka_metadata"), meta))))


def archive_documents(messages: DataFrame, topics: list[str] = SOURCE_TOPICS) -> DataFrame:
    """The archive consumer: accepted messages filed under ``topic-yyyy.MM``.

    The month comes from the broker timestamp, which stands in for the
    consumer's processing time so that reruns file every message the same way.
    """
    ok = decode_messages(messages, topics, keep_key=True).where(F.col("reject_reason").isNull())
    return with_metadata(ok).select(
        F.concat(F.col("topic"), F.lit("-"), F.date_format("timestamp", "yyyy.MM")).alias("index_name"),
        "topic", "partition", "offset", F.col("key_text").alias("msg_key"), "document")


def message_rejects(messages: DataFrame, topics: list[str], stage: str) -> DataFrame:
    """Rejected message identities as ``(stage, source_ref, reason, raw)``."""
    return rejected(decode_messages(messages, topics, keep_value=True), stage)


def rejected(decoded: DataFrame, stage: str) -> DataFrame:
    """What ``decode_messages`` rejected (called with ``keep_value``), as the quarantine holds it."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        F.lit(stage).alias("stage"),
        F.concat_ws(":", "topic", "partition", "offset").alias("source_ref"),
        F.col("reject_reason").alias("reason"), F.col("value").alias("raw"))


# ---------------------------------------------------------------- typing
# Each validator takes a staged ``Field`` and returns (typed value, is valid).
# Absent and JSON-null fields are valid and give null.

def keyword(x: J.Field) -> tuple[Column, Column]:
    """Keyword field: scalars kept as text; objects and arrays are invalid."""
    ok = x.null_or_absent | x.is_string | x.is_numeric | x.is_bool
    return (x.scalar_text, ok)


def ip_field(x: J.Field) -> tuple[Column, Column]:
    return (x.scalar_text, x.null_or_absent | (x.is_string & is_ip(x.s)))


def port_field(x: J.Field) -> tuple[Column, Column]:
    n = x.whole("bigint")
    ok = F.coalesce(n.between(0, 65535), F.lit(False))
    return (F.when(ok, n.cast("int")), x.null_or_absent | ok)


def long_field(x: J.Field) -> tuple[Column, Column]:
    n = x.whole("bigint")
    return (n, x.null_or_absent | n.isNotNull())


def double_field(x: J.Field) -> tuple[Column, Column]:
    d = x.double
    return (d, x.null_or_absent | d.isNotNull())


def date_field(x: J.Field) -> tuple[Column, Column]:
    """ISO-8601 text (no zone means UTC) or epoch milliseconds as a number."""
    iso = F.when(x.is_string, J.iso_timestamp(x.s))
    millis = x.decimal
    value = F.coalesce(iso, F.timestamp_micros((millis * 1000).try_cast("bigint")))
    return (value, x.null_or_absent | value.isNotNull())


GEO_TYPE = "struct<country:string,city:string,latitude:double,longitude:double>"
_LATLON_RE = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*,\s*(-?[0-9]+(\.[0-9]+)?)\s*$"
GEO_PARTS = ["country", "city", "latitude", "longitude"]


def geo_field(x: J.Field, parts: dict[str, J.Field]) -> tuple[Column, Column]:
    """An object with country, city, latitude, longitude, or a 'lat,lon' string."""
    country, c_ok = keyword(parts["country"])
    city, ci_ok = keyword(parts["city"])
    lat, la_ok = double_field(parts["latitude"])
    lon, lo_ok = double_field(parts["longitude"])
    is_pair = x.is_string & F.coalesce(x.s.rlike(_LATLON_RE), F.lit(False))
    obj = F.struct(country.alias("country"), city.alias("city"),
                   lat.alias("latitude"), lon.alias("longitude"))
    pair = F.struct(F.lit(None).cast("string").alias("country"),
                    F.lit(None).cast("string").alias("city"),
                    F.regexp_extract(x.s, _LATLON_RE, 1).cast("double").alias("latitude"),
                    F.regexp_extract(x.s, _LATLON_RE, 3).cast("double").alias("longitude"))
    value = F.when(x.is_object, obj).when(is_pair, pair)
    ok = x.null_or_absent | (x.is_object & c_ok & ci_ok & la_ok & lo_ok) | is_pair
    return (value, F.coalesce(ok, F.lit(False)))


def string_array_field(x: J.Field) -> tuple[Column, Column]:
    """A string or an array of strings, returned as an array in given order."""
    arr = F.try_variant_get(x.f, "$", "array<variant>")
    kinds = F.transform(arr, lambda e: F.schema_of_variant(e))
    all_strings = F.forall(kinds, lambda k: k.isin("STRING", "VOID"))
    value = (F.when(x.is_string, F.array(x.s))
             .when(x.is_array, F.transform(arr, lambda e: J.as_string(e))))
    ok = x.null_or_absent | x.is_string | (x.is_array & F.coalesce(all_strings, F.lit(True)))
    return (value, F.coalesce(ok, F.lit(False)))


INDICATOR_TYPE = "array<struct<type:string,value:string,confidence:double>>"


def indicators_field(x: J.Field) -> tuple[Column, Column]:
    """Array of objects with type, value and confidence; order kept."""
    arr = F.try_variant_get(x.f, "$", "array<variant>")
    # Stage 1: pull the three members out of every element once.
    staged = F.transform(arr, lambda e: F.struct(
        F.schema_of_variant(e).alias("k"),
        F.try_variant_get(e, "$.type", "variant").alias("ty"),
        F.try_variant_get(e, "$.value", "variant").alias("va"),
        F.try_variant_get(e, "$.confidence", "variant").alias("co")))

    def member(e: Column, name: str) -> J.Field:
        f = e[name]
        return J.Field(f, F.schema_of_variant(f), J.as_string(f))

    def elem_ok(e: Column) -> Column:
        _, t_ok = keyword(member(e, "ty"))
        _, v_ok = keyword(member(e, "va"))
        _, c_ok = double_field(member(e, "co"))
        return F.coalesce(e["k"].startswith("OBJECT") & t_ok & v_ok & c_ok, F.lit(False))

    def elem(e: Column) -> Column:
        return F.struct(keyword(member(e, "ty"))[0].alias("type"),
                        keyword(member(e, "va"))[0].alias("value"),
                        double_field(member(e, "co"))[0].alias("confidence"))

    value = F.when(x.is_array, F.transform(staged, elem))
    ok = x.null_or_absent | (x.is_array & F.coalesce(F.forall(staged, elem_ok), F.lit(True)))
    return (value, F.coalesce(ok, F.lit(False)))


def _conform(docs: DataFrame, spec: list[tuple[str, str, callable]]) -> DataFrame:
    """Type declared fields; ``_failed`` names the first invalid one (null if none).

    The raw ``value`` is carried along for the quarantine.
    """
    names = [name for name, _, _ in spec]
    nested = {f"geolocation.{p}": f"$['geolocation']['{p}']" for p in GEO_PARTS} \
        if "geolocation" in names else {}
    fields = J.Fields(names + list(nested))
    staged = fields.extract(docs, F.col("v"), nested)
    cols, checks = [], []
    for name, _, kind in spec:
        if kind is geo_field:
            value, ok = geo_field(fields[name], {p: fields[f"geolocation.{p}"] for p in GEO_PARTS})
        else:
            value, ok = kind(fields[name])
        cols.append(value.alias(name))
        checks.append(F.when(~ok, F.lit(name)))
    declared = names + ["kafka_metadata"]
    extra = F.transform_values(
        F.map_filter(J.object_entries(F.col("v")), lambda k, _: ~k.isin(*declared)),
        lambda _, x: F.to_json(x))
    return computed_once(staged.select(*IDENTITY, *cols, extra.alias("extra"),
                                       F.coalesce(*checks).alias("_failed"), "value"))


HONEYPOT_SPEC = [
    ("timestamp", "timestamp", date_field), ("source_ip", "string", ip_field),
    ("destination_ip", "string", ip_field), ("source_port", "int", port_field),
    ("destination_port", "int", port_field), ("protocol", "string", keyword),
    ("honeypot_type", "string", keyword), ("attack_type", "string", keyword),
    ("severity", "string", keyword), ("raw_log", "string", keyword),
    ("geolocation", GEO_TYPE, geo_field),
]
FIREWALL_SPEC = [
    ("timestamp", "timestamp", date_field), ("firewall_vendor", "string", keyword),
    ("action", "string", keyword), ("source_ip", "string", ip_field),
    ("destination_ip", "string", ip_field), ("source_port", "int", port_field),
    ("destination_port", "int", port_field), ("protocol", "string", keyword),
    ("bytes_sent", "bigint", long_field), ("bytes_received", "bigint", long_field),
    ("rule_name", "string", keyword), ("threat_category", "string", keyword),
]
SIEM_SPEC = [
    ("timestamp", "timestamp", date_field), ("siem_vendor", "string", keyword),
    ("event_type", "string", keyword), ("severity", "string", keyword),
    ("confidence", "double", double_field), ("correlation_id", "string", keyword),
    ("assets_affected", "array<string>", string_array_field),
    ("indicators", INDICATOR_TYPE, indicators_field),
]

TEMPLATES = {
    "honeypot": (HONEYPOT_TOPICS, HONEYPOT_SPEC),
    "firewall": (FIREWALL_TOPICS, FIREWALL_SPEC),
    "siem": (SIEM_TOPICS, SIEM_SPEC),
}


def conform_all(messages: DataFrame, family: str, decoded: DataFrame | None = None) -> DataFrame:
    """Typed documents of one family with ``_failed`` (null when accepted).

    ``decoded`` may pass the output of ``decode_messages`` over more topics,
    so that several families share one decoding pass.
    """
    topics, spec = TEMPLATES[family]
    source = decoded if decoded is not None else decode_messages(messages, topics, keep_value=True)
    docs = source.where(F.col("reject_reason").isNull() & F.col("topic").isin(*topics))
    return _conform(docs, spec)


def conform_documents(messages: DataFrame, family: str) -> DataFrame:
    """Accepted documents of ``honeypot``, ``firewall`` or ``siem`` typed to the template."""
    return conform_all(messages, family).where(F.col("_failed").isNull()) \
        .drop("_failed", "value")


def typed_schema(family: str) -> str:
    """Columns of a family's stored documents: those of ``conform_documents``, and the month of their time."""
    fields = ", ".join(f"{name} {kind}" for name, kind, _ in TEMPLATES[family][1])
    return f"topic string, partition int, offset bigint, {fields}, extra map<string,string>, month string"


def conform_rejects(messages: DataFrame, family: str, stage: str,
                    decoded: DataFrame | None = None) -> DataFrame:
    """Documents a template rejects, with the first failing field as the reason."""
    return template_rejects(conform_all(messages, family, decoded), stage)


def template_rejects(typed: DataFrame, stage: str) -> DataFrame:
    """What ``conform_all`` rejected, as the quarantine holds it."""
    return typed.where(F.col("_failed").isNotNull()).select(
        F.lit(stage).alias("stage"),
        F.concat_ws(":", "topic", "partition", "offset").alias("source_ref"),
        F.concat(F.lit("invalid_field:"), F.col("_failed")).alias("reason"),
        F.col("value").alias("raw"))


# ---------------------------------------------------------------- canonical

_CANONICAL_FIELDS = ["timestamp", "@timestamp", "event_type", "eventid", "attack_type",
                     "action", "severity", "source_ip", "src_ip", "destination_ip", "dst_ip",
                     "source_port", "src_port", "destination_port", "dst_port",
                     "device", "sensor", "risk_score"]


def canonical_from_documents(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents (identity, broker ``timestamp``, ``v``) to canonical events.

    Country is left to the caller, which joins the location lookup.  ``also``
    names further top-level fields to return where they are JSON strings.
    """
    fields = J.Fields([*_CANONICAL_FIELDS, *also], typed=["risk_score", *also])
    staged = fields.extract(docs, F.col("v"))

    def s(name: str) -> Column:
        return fields[name].scalar_text

    def port(name: str) -> Column:
        n = fields[name].whole("bigint")
        return F.when(n.between(0, 65535), n.cast("int"))

    topic = F.col("topic")
    source_type = (F.when(topic.startswith("honeypot-"), "honeypot")
                   .when(topic.startswith("firewall-"), "firewall")
                   .when(topic.startswith("siem-"), "siem"))
    event_type = (F.when(source_type == "honeypot",
                         F.coalesce(s("event_type"), s("eventid"), s("attack_type")))
                  .when(source_type == "firewall", F.lower(s("action")))
                  .otherwise(s("event_type")))
    risk = fields["risk_score"]
    return staged.select(
        F.concat_ws(":", "topic", "partition", "offset").alias("event_key"),
        F.coalesce(J.iso_timestamp(fields["timestamp"].scalar_text),
                   J.epoch_seconds_to_ts(fields["@timestamp"].decimal),
                   F.col("timestamp")).alias("timestamp"),
        F.col("timestamp").alias("ingest_time"),
        source_type.alias("source_type"),
        event_type.alias("event_type"),
        s("severity").alias("severity"),
        F.coalesce(s("source_ip"), s("src_ip")).alias("source_ip"),
        F.coalesce(s("destination_ip"), s("dst_ip")).alias("destination_ip"),
        F.coalesce(port("source_port"), port("src_port")).alias("source_port"),
        F.coalesce(port("destination_port"), port("dst_port")).alias("destination_port"),
        F.coalesce(s("device"), s("sensor")).alias("host"),
        F.when(risk.is_numeric, risk.double).alias("risk_score"),
        *[fields[name].text.alias(name) for name in also],
    )


CANONICAL_COLUMNS = [
    "event_key", "timestamp", "ingest_time", "source_type", "event_type", "severity",
    "source_ip", "destination_ip", "source_port", "destination_port", "host", "country",
    "risk_score",
]
CANONICAL_SCHEMA = ("event_key string, timestamp timestamp, ingest_time timestamp, source_type string, event_type string, "
                    "severity string, source_ip string, destination_ip string, source_port int, destination_port int, "
                    "host string, country string, risk_score double")
