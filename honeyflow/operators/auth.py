"""SSH logins and failures from collected auth records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeyflow.functions.ip import ipv4_to_long
from honeyflow.operators.correlate import sorted_list_text
from honeyflow.operators.enrich import RangeTable
from honeyflow.operators.normalize import LINE_ID
from honeyflow.session import written

# sshd's message for a rejected password, with the user and source address.
FAILED_PASSWORD_RE = r"Failed password for (invalid user )?(\S+) from (\S+) port ([0-9]+)"

# sshd's whole message for a tried password: outcome, user (any text) and source address.
PASSWORD_RE = r"(?s)\A(Accepted|Failed) password for (.*) from ([^ ]+) port [0-9]+ ssh2\z"
HOUR = 3_600_000_000  # microseconds

# sshd's whole message for any accepted login: method, user (any text) and source address.
LOGIN_RE = r"(?s)\AAccepted [^ ]+ for (.*) from ([^ ]+) port [0-9]+ ssh2(:.*)?\z"
EARTH_KM = 6371.0


def failed_logins(records: DataFrame) -> DataFrame:
    """One row per failed SSH password attempt in ``system.auth`` collector records.

    Auth syslog records carry ``host``, ``ident`` and ``message``; journal
    records of ssh.service carry ``_HOSTNAME`` and ``MESSAGE``.  Copies of a
    line (same file and offset) count once.
    """
    rec = F.col("record")
    is_sshd = F.coalesce(rec["ident"].startswith("sshd"), F.lit(False)) \
        | rec["MESSAGE"].isNotNull()
    message = F.coalesce(rec["message"], rec["MESSAGE"])
    auth = records.where((F.col("destination") == "archive") & (F.col("tag") == "system.auth")) \
        .where(is_sshd & message.rlike(FAILED_PASSWORD_RE)) \
        .select("file_path", "byte_offset", "event_time",
                F.coalesce(rec["host"], rec["_HOSTNAME"]).alias("host"),
                F.regexp_extract(message, FAILED_PASSWORD_RE, 2).alias("username"),
                F.regexp_extract(message, FAILED_PASSWORD_RE, 3).alias("source_ip"),
                (F.length(F.regexp_extract(message, FAILED_PASSWORD_RE, 1)) > 0).alias("invalid_user"))
    return auth.dropDuplicates(["file_path", "byte_offset"])


def bruteforce_sources(failures: DataFrame, window: str = "5 minutes", threshold: int = 10) -> DataFrame:
    """Source addresses with more than ``threshold`` failed logins in a tumbling window."""
    grouped = failures.groupBy(F.window("event_time", window).alias("w"), "source_ip").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum(F.col("invalid_user").cast("int")).alias("invalid_user_attempts"),
        F.collect_set("username").alias("_users"), F.collect_set("host").alias("_hosts"))
    return grouped.where(F.col("failures") > threshold).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source_ip",
        "failures", F.col("invalid_user_attempts").cast("bigint").alias("invalid_user_attempts"),
        F.size("_users").cast("bigint").alias("distinct_users"),
        sorted_list_text(F.col("_users")).alias("usernames"),
        F.array_sort("_hosts").alias("hosts"))


def password_logins(records: DataFrame) -> DataFrame:
    """Every SSH password tried, right or wrong; a file line counts once, as first read."""
    rec = F.col("record")
    journal = rec["_SYSTEMD_UNIT"].isNotNull()
    message = F.when(journal, rec["MESSAGE"]).otherwise(rec["message"])
    part = lambda i: F.regexp_extract(message, PASSWORD_RE, i)
    told = F.when(message.rlike(PASSWORD_RE), F.struct(
        F.col("event_time").alias("time"), F.when(journal, rec["_HOSTNAME"]).otherwise(rec["host"]).alias("host"),
        (part(1) == "Accepted").alias("accepted"), part(2).alias("username"), part(3).alias("source_ip")))
    return records.where((F.col("destination") == "archive") & (F.col("tag") == "system.auth")) \
        .select(*LINE_ID, "ingest_time", told.alias("told")) \
        .groupBy(*LINE_ID).agg(F.min_by("told", "ingest_time").alias("told")) \
        .where(F.col("told").isNotNull()).select(*LINE_ID, "told.*")


def break_ins(tried: DataFrame, attacks: DataFrame, more_than: int = 10) -> DataFrame:
    """Accepted logins after over ``more_than`` failures within an hour, or after any honeypot attack.

    ``tried`` holds ``password_logins`` rows, ``attacks`` the ``source_ip`` and
    ``time`` of honeypot events.  A failure adds one to its address's count and
    takes it back an hour later, so each login reads a running sum.  Sums run
    within an address's hour and start from the totals of its earlier hours, so
    a busy address is spread over many tasks.
    """
    us, login = F.unix_micros("time"), F.struct(*LINE_ID, "time", "host", "username")
    step = lambda at, failed, attacked: F.struct(at.alias("us"), F.lit(failed).alias("failed"), F.lit(attacked).alias("attacked"))
    logins = tried.where("accepted")
    failures = tried.where("not accepted").select("source_ip", F.explode(F.array(step(us, 1, 0), step(us + HOUR, -1, 0))).alias("s"))
    steps = failures.unionByName(attacks.select("source_ip", step(us, 0, 1).alias("s"))) \
        .join(logins.select("source_ip"), "source_ip", "left_semi") \
        .groupBy("source_ip", "s.us").agg(F.sum("s.failed").alias("failed"), F.sum("s.attacked").alias("attacked"))
    marks = logins.select("source_ip", us.alias("us"), F.lit(0).alias("failed"), F.lit(0).alias("attacked"), login.alias("login"))
    rows = written(steps.unionByName(marks, allowMissingColumns=True)
                   .withColumn("hour", F.floor(F.col("us") / HOUR)), "address-steps")

    earlier = Window.partitionBy("source_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_ip", "hour").orderBy("us", F.col("login").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.groupBy("source_ip", "hour").agg(F.sum("failed").alias("failed"), F.sum("attacked").alias("attacked"))
    before = totals.select("source_ip", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier")
                                                  for c in ("failed", "attacked")])
    counted = rows.select("source_ip", "hour", "login", *[F.sum(c).over(within).alias(c) for c in ("failed", "attacked")])
    return counted.where(F.col("login").isNotNull()).join(before, ["source_ip", "hour"]).select(
        "login.*", "source_ip", (F.col("failed") + F.col("failed_earlier")).alias("failed_before"),
        (F.col("attacked") + F.col("attacked_earlier")).alias("honeypot_before")) \
        .where((F.col("failed_before") > more_than) | (F.col("honeypot_before") > 0))


def accepted_logins(records: DataFrame) -> DataFrame:
    """Every accepted SSH login, by any method; a file line counts once, as first read."""
    rec = F.col("record")
    message = F.when(rec["_SYSTEMD_UNIT"].isNotNull(), rec["MESSAGE"]).otherwise(rec["message"])
    told = F.when(message.rlike(LOGIN_RE), F.struct(
        F.col("event_time").alias("time"), F.regexp_extract(message, LOGIN_RE, 1).alias("username"),
        F.regexp_extract(message, LOGIN_RE, 2).alias("source_ip")))
    return records.where((F.col("destination") == "archive") & (F.col("tag") == "system.auth")) \
        .select(*LINE_ID, "ingest_time", told.alias("told")) \
        .groupBy(*LINE_ID).agg(F.min_by("told", "ingest_time").alias("told")) \
        .where(F.col("told").isNotNull()).select(*LINE_ID, "told.*")


def auth_messages(records: DataFrame, without_text: DataFrame) -> DataFrame:
    """``time`` and ``message`` of every auth record that has one; a file line counts once, as first read.

    ``without_text`` names the journal lines whose message is no text.
    """
    rec = F.col("record")
    journal = rec["_SYSTEMD_UNIT"].isNotNull()
    read = records.where((F.col("destination") == "archive") & (F.col("tag") == "system.auth")) \
        .select(*LINE_ID, "ingest_time", F.struct(F.col("event_time").alias("time"), F.when(journal, rec["MESSAGE"])
                                                  .otherwise(rec["message"]).alias("message")).alias("told"))
    told = read.groupBy(*LINE_ID).agg(F.min("ingest_time").alias("ingest_time"), F.min_by("told", "ingest_time").alias("told"))
    return told.join(without_text, [*LINE_ID, "ingest_time"], "left_anti").where("told.message is not null").select(*LINE_ID, "told.*")


def impossible_moves(logins: DataFrame, places: RangeTable, most_km_h: float = 1000.0) -> DataFrame:
    """Logins too far from the same user's previous one for the time between them.

    ``places`` gives ``latitude`` and ``longitude``; logins without a place or a
    time are left out.  Each login is compared within its user's day, and a day's
    first one with the last of the days before, so a busy account is spread over
    many tasks.
    """
    placed = places.join(logins.where(F.col("time").isNotNull()), ipv4_to_long(F.col("source_ip"))).where("latitude is not null")
    seen = written(placed.select("username", F.to_date("time").alias("day"),
                                 F.struct("time", *LINE_ID, "source_ip", "latitude", "longitude").alias("now")), "placed-logins")
    ends = seen.groupBy("username", "day").agg(F.max("now").alias("last"))
    before = ends.select("username", "day", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("before"))
    previous = F.coalesce(F.lag("now").over(Window.partitionBy("username", "day").orderBy("now")), F.col("before"))
    moves = seen.join(before, ["username", "day"]).withColumn("previous", previous).where(F.col("previous").isNotNull())
    hours = (F.unix_micros("now.time") - F.unix_micros("previous.time")) / HOUR
    return moves.withColumn("distance_km", distance_km("previous", "now")).where(F.col("distance_km") > most_km_h * hours).select(
        *[F.col(f"now.{c}") for c in LINE_ID], "username", "now.time", "now.source_ip",
        F.col("previous.time").alias("previous_time"), F.col("previous.source_ip").alias("previous_ip"), "distance_km")


def distance_km(a: str, b: str) -> Column:
    """The great-circle distance between two places, by their ``latitude`` and ``longitude``."""
    angle = lambda place, c: F.radians(F.col(f"{place}.{c}"))
    half = lambda c: F.pow(F.sin((angle(b, c) - angle(a, c)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half("latitude") + F.cos(angle(a, "latitude"))
                                                * F.cos(angle(b, "latitude")) * half("longitude"))))
