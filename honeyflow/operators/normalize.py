"""Collected log lines to events: the producers' and the collector's parsers.

Each parser is a whole-table job built from Spark expressions.  Lines are
decoded from bytes once, parsed once (``computed_once`` keeps the accept and
reject filters from re-parsing) and split into accepted rows and rejects with
a reason, so that accepted plus rejected always accounts for the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions import jsonv as J
from honeyflow.functions.frames import computed_once
from honeyflow.functions.severity import firewall_severity, honeypot_severity
from honeyflow.functions.text import decode_utf8_lossy, iso_micros, py_str, py_strip

COWRIE_TAG = "honeypot.cowrie"
DIONAEA_TAG = "honeypot.dionaea"
FIREWALL_TAG = "firewall.paloalto"
AUTH_TAG = "system.auth"
JOURNAL_TAG = "system.journal"
LINE_ID = ["file_path", "byte_offset"]

HONEYPOT_EVENT_COLUMNS = [
    "timestamp", "honeypot_type", "source_ip", "source_port", "destination_port", "username",
    "password", "command", "session_id", "event_type", "severity", "raw_log",
]
FIREWALL_EVENT_COLUMNS = [
    "timestamp", "firewall_vendor", "source_ip", "destination_ip", "source_port",
    "destination_port", "action", "log_type", "device", "severity", "raw_log",
]


def line_rejects(rows: DataFrame, stage: str) -> DataFrame:
    """Rejected lines as ``(stage, source_ref, reason, raw)``."""
    return rows.where(F.col("reject_reason").isNotNull()).select(
        F.lit(stage).alias("stage"),
        F.concat_ws(":", "file_path", "byte_offset").alias("source_ref"),
        F.col("reject_reason").alias("reason"), F.col("line").alias("raw"))


# ---------------------------------------------------------------- cowrie

_COWRIE_KEYS = ["eventid", "src_ip", "src_port", "dst_port", "input", "session",
                "username", "password", "timestamp", "url"]


def parse_cowrie(lines: DataFrame) -> DataFrame:
    """Cowrie lines to honeypot producer events plus ``reject_reason``.

    Renames follow the producer; the defaults 2222 and '' apply only when the
    key is absent, explicit nulls stay null, ports must be JSON integers.
    Also returns ``event_time``, the line's own ISO timestamp, ``download_url``
    (only if a JSON string), and the line's identity and ``ingest_time``.
    """
    text = py_strip(decode_utf8_lossy(F.col("line")))
    parsed = computed_once(
        lines.where(F.col("tag") == COWRIE_TAG)
        .select(*LINE_ID, "ingest_time", "line", text.alias("text"))
        .withColumn("v", J.parse_object(F.col("text"))))
    fields = J.Fields(_COWRIE_KEYS, typed=["src_port", "dst_port", "url"])
    f = fields.extract(parsed, F.col("v"))
    source_ip = fields["src_ip"].scalar_text
    events = f.select(
        *LINE_ID, "ingest_time", "line",
        F.col("ingest_time").alias("timestamp"),
        F.lit("cowrie").alias("honeypot_type"),
        source_ip.alias("source_ip"),
        fields["src_port"].json_int.alias("source_port"),
        F.when(fields["dst_port"].absent, F.lit(2222))
        .otherwise(fields["dst_port"].json_int).alias("destination_port"),
        fields["username"].scalar_text.alias("username"),
        fields["password"].scalar_text.alias("password"),
        F.when(fields["input"].absent, F.lit("")).otherwise(fields["input"].scalar_text).alias("command"),
        fields["session"].scalar_text.alias("session_id"),
        fields["eventid"].scalar_text.alias("event_type"),
        honeypot_severity(fields["eventid"].scalar_text).alias("severity"),
        F.col("text").alias("raw_log"),
        J.iso_timestamp(fields["timestamp"].scalar_text).alias("event_time"),
        fields["url"].text.alias("download_url"),
        F.when(F.length("text") == 0, "empty_line")
        .when(F.col("v").isNull(), "not_json_object").alias("reject_reason"),
    )
    return events


def with_msg_key(events: DataFrame) -> DataFrame:
    """The honeypot producer's message key ``{source_ip}_{isoformat(timestamp)}``."""
    return events.withColumn(
        "msg_key", F.concat(py_str(F.col("source_ip")), F.lit("_"), iso_micros(F.col("timestamp"))))


def event_json(columns: list[str]) -> Column:
    """A producer event as one JSON object: null fields stay, only a null ``geolocation`` is left out."""
    fields = {c: iso_micros(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in columns}
    as_json = lambda names: F.to_json(F.struct(*[fields[c] for c in names]), {"ignoreNullFields": "false"})
    if "geolocation" not in columns:
        return as_json(columns)
    placeless = as_json([c for c in columns if c != "geolocation"])
    return F.when(F.col("geolocation").isNull(), placeless).otherwise(as_json(columns))


def honeypot_records(events: DataFrame) -> DataFrame:
    """Located and keyed cowrie events as records of the bus."""
    return events.select(F.col("msg_key").cast("binary").alias("key"),
                         event_json([*HONEYPOT_EVENT_COLUMNS, "geolocation"]).cast("binary").alias("value"),
                         F.lit("honeypot-cowrie").alias("topic"))


def firewall_records(events: DataFrame) -> DataFrame:
    """Firewall events as records of the bus, which have no key."""
    return events.select(F.lit(None).cast("binary").alias("key"),
                         event_json(FIREWALL_EVENT_COLUMNS).cast("binary").alias("value"),
                         F.lit("firewall-paloalto").alias("topic"))


# ---------------------------------------------------------------- firewall

# The firewall producer's search pattern (groups: time, device, log_type,
# source_ip, destination_ip, source_port, destination_port, action).
FIREWALL_PATTERN = (
    r"(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})\s+(\S+)\s+(\w+):\s*"
    r".*src=(\d+\.\d+\.\d+\.\d+)\s+.*dst=(\d+\.\d+\.\d+\.\d+)\s+"
    r".*sport=(\d+)\s+.*dport=(\d+)\s+.*action=(\w+)"
)
# Java flags: (?U) makes \w, \d, \s Unicode-aware as in Python; (?d) makes
# only \n end a line, so '.' matches what Python's '.' matches.
_JAVA_FLAGS = "(?dU)"
_SEP = "\u0001"


def parse_firewall(lines: DataFrame) -> DataFrame:
    """Palo Alto syslog lines to firewall producer events plus ``reject_reason``.

    The unanchored, greedy search is run once by ``rlike``; matching lines are
    then rewritten by one ``regexp_replace`` whose replacement lists the groups,
    instead of one regex pass per group.  The device (``\\S+``, the only group
    that may hold the separator) comes last and keeps the remainder of a
    limited split.
    """
    text = decode_utf8_lossy(F.col("line"))
    pattern = _JAVA_FLAGS + FIREWALL_PATTERN
    whole = _JAVA_FLAGS + "^(?s:.*?)" + FIREWALL_PATTERN + "(?s:.*)$"
    groups = _SEP.join(["$4", "$5", "$6", "$7", "$8", "$3", "$2"])
    base = lines.where(F.col("tag") == FIREWALL_TAG) \
        .select(*LINE_ID, "ingest_time", "line", text.alias("text"))
    vendor = F.lower(F.col("text")).contains("paloalto")
    matched = vendor & F.col("text").rlike(pattern)
    parts = F.split(F.regexp_replace(F.col("text"), whole, groups), _SEP, 7)
    staged = computed_once(base.select(
        "*", vendor.alias("_vendor"), matched.alias("_matched"),
        F.when(matched, parts).alias("_p")))
    p = F.col("_p")
    action = p.getItem(4)
    return staged.select(
        *LINE_ID, "ingest_time", "line",
        F.col("ingest_time").alias("timestamp"),
        F.lit("paloalto").alias("firewall_vendor"),
        p.getItem(0).alias("source_ip"),
        p.getItem(1).alias("destination_ip"),
        p.getItem(2).try_cast("int").alias("source_port"),
        p.getItem(3).try_cast("int").alias("destination_port"),
        action.alias("action"),
        p.getItem(5).alias("log_type"),
        p.getItem(6).alias("device"),
        firewall_severity(action).alias("severity"),
        F.col("text").alias("raw_log"),
        F.when(~F.col("_vendor"), "not_paloalto")
        .when(~F.col("_matched"), "no_pattern_match").alias("reject_reason"),
    )


# ---------------------------------------------------------------- collector

SYSLOG_TIME = r"(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})"
# The collector's parsers for auth and firewall syslog lines.
AUTH_RE = "(?d)^" + SYSLOG_TIME + r"\s+(\S+)\s+(\S+):\s*(.*)"
FIREWALL_SYSLOG_RE = "(?d)^" + SYSLOG_TIME + r"\s+(\S+)\s+(\w+):\s*(.*)"
# Cowrie and Dionaea event time accepted by the collector's JSON parser.
JSON_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+Z\z"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Tags routed to a topic of the same name with '.' replaced by '-'.
ROUTED_TAGS = [COWRIE_TAG, DIONAEA_TAG, FIREWALL_TAG]


def syslog_time(text: Column, ingest_time: Column) -> Column:
    """A year-less syslog time in UTC, in the year of ``ingest_time``.

    The year before is used when the result would be invalid or more than a
    day ahead of the ingest time; null when neither year gives a valid time.
    """
    parts = F.split(F.trim(text), r"\s+")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(parts.getItem(0)))
    day = parts.getItem(1).try_cast("int")
    hms = F.split(parts.getItem(2), ":")

    def at(year: Column) -> Column:
        return F.try_make_timestamp(year, month.cast("int"), day, hms.getItem(0).try_cast("int"),
                                    hms.getItem(1).try_cast("int"),
                                    hms.getItem(2).try_cast("decimal(8,6)"))

    year = F.year(ingest_time)
    this_year = at(year)
    ahead = this_year > ingest_time + F.expr("INTERVAL 1 DAY")
    return F.when(this_year.isNull() | ahead, at(year - 1)).otherwise(this_year)


def collect_records(lines: DataFrame) -> DataFrame:
    """Parse, tag and route every collected line as the log collector does.

    Returns ``destination, tag, file_path, byte_offset, ingest_time,
    event_time, record``; every record goes to ``archive`` and the three
    routed tags also to their topic.  Journal records are kept only for
    ``ssh.service`` and become ``system.auth``.
    """
    text = py_strip(decode_utf8_lossy(F.col("line")))
    tag = F.col("tag")
    is_json = tag.isin(COWRIE_TAG, DIONAEA_TAG, JOURNAL_TAG)
    base = computed_once(lines.select(
        "tag", *LINE_ID, "ingest_time", text.alias("text"),
        F.when(is_json, J.parse_object(text)).alias("v")))
    fields = J.Fields(["timestamp", "_SYSTEMD_UNIT", "__REALTIME_TIMESTAMP"], typed=[])
    f = fields.extract(base, F.col("v"))

    # Top-level fields as text: strings unquoted, numbers as written, nested
    # values as compact JSON in their original key order.  The VARIANT parse
    # above decides validity; from_json only renders accepted objects.
    json_record = F.from_json(F.col("text"), "map<string,string>", {"allowSingleQuotes": "false"})
    t = F.col("text")
    auth_ok = t.rlike(AUTH_RE)
    fw_ok = t.rlike(FIREWALL_SYSLOG_RE)

    def groups(regex: str, names: list[str]) -> Column:
        return F.create_map(*[c for i, n in enumerate(names)
                              for c in (F.lit(n), F.regexp_extract(t, regex, i + 1))])

    auth_record = groups(AUTH_RE, ["time", "host", "ident", "message"])
    fw_record = groups(FIREWALL_SYSLOG_RE, ["time", "device", "log_type", "message"])
    failed = F.create_map(F.lit("log"), t)
    record = (F.when(is_json & F.col("v").isNotNull(), json_record)
              .when((tag == AUTH_TAG) & auth_ok, auth_record)
              .when((tag == FIREWALL_TAG) & fw_ok, fw_record)
              .otherwise(failed))
    unit = fields["_SYSTEMD_UNIT"].scalar_text
    keep = (tag != JOURNAL_TAG) | F.coalesce(unit == "ssh.service", F.lit(False))
    out_tag = F.when(tag == JOURNAL_TAG, F.lit(AUTH_TAG)).otherwise(tag)

    json_time = fields["timestamp"].scalar_text
    syslog_text = F.when((tag == AUTH_TAG) & auth_ok, F.regexp_extract(t, AUTH_RE, 1)) \
        .when((tag == FIREWALL_TAG) & fw_ok, F.regexp_extract(t, FIREWALL_SYSLOG_RE, 1))
    journal_us = fields["__REALTIME_TIMESTAMP"].scalar_text
    event_time = F.coalesce(
        F.when(tag.isin(COWRIE_TAG, DIONAEA_TAG) & json_time.rlike(JSON_TIME_RE),
               json_time.try_cast("timestamp")),
        F.when(syslog_text.isNotNull(), syslog_time(syslog_text, F.col("ingest_time"))),
        F.when((tag == JOURNAL_TAG) & journal_us.rlike("^[0-9]+$"),
               F.timestamp_micros(journal_us.try_cast("bigint"))),
        F.col("ingest_time"))

    staged = f.where(keep).select(out_tag.alias("tag"), *LINE_ID, "ingest_time",
                                  event_time.alias("event_time"), record.alias("record"))
    rec = F.col("record")

    def add_default(m: Column, key: str, value: Column) -> Column:
        return F.when(F.array_contains(F.map_keys(m), key), m) \
            .otherwise(F.map_concat(m, F.create_map(F.lit(key), value)))

    kind = (F.when(F.col("tag").startswith("honeypot."), F.lit("honeypot"))
            .when(F.col("tag").startswith("firewall."), F.lit("firewall")))
    tagged = F.when(kind.isNotNull(),
                    add_default(add_default(rec, "source_type", kind),
                                "data_classification", F.lit("security"))).otherwise(rec)
    destinations = F.when(F.col("tag").isin(*ROUTED_TAGS),
                          F.array(F.lit("archive"), F.regexp_replace(F.col("tag"), "\\.", "-"))) \
        .otherwise(F.array(F.lit("archive")))
    return staged.select(F.explode(destinations).alias("destination"), "tag", *LINE_ID,
                         "ingest_time", "event_time", tagged.alias("record"))


def journal_lines_without_text(lines: DataFrame) -> DataFrame:
    """Journal lines whose ``MESSAGE`` is no JSON string; the journal writes messages that are no text as lists of bytes."""
    told = F.try_variant_get(J.parse_object(py_strip(decode_utf8_lossy(F.col("line")))), "$.MESSAGE", "variant")
    return lines.where(F.col("tag") == JOURNAL_TAG).where(F.schema_of_variant(told) != "STRING").select(*LINE_ID, "ingest_time")
