"""Counter panels, alert rules and counter series derived from events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.functions.severity import threat_level
from honeyflow.operators import metrics as M
from honeyflow.plans.rollups import narrow_events as canonical
from honeyflow.session import kept_dir, written
from honeyflow.sources.streams import to_topic_records
from honeyflow.sources.tables import METRIC_SAMPLES, load

# Evaluation grid of the dashboard and rule queries over the sample day.
GRID_START = M.utc(2026, 1, 6, 0, 0, 0)
GRID_END = M.utc(2026, 1, 7, 0, 5, 0)
# Scrape grid of the counters derived from events.
COUNTER_END = M.utc(2026, 1, 7, 0, 0, 0)
PANEL_AS_OF = M.utc(2026, 1, 7, 0, 0, 0)

EVENTS_TOTAL = "security_events_total"
UNIQUE_IPS = "unique_source_ips"
ALERT_COLUMNS = ["alertname", "instance", "threat_level", "source_ip", "t", "state",
                 "active_since", "value", "alert_severity", "summary", "description"]


def _samples(spark: SparkSession, base: str, metric: str | None = None) -> DataFrame:
    s = load(spark, base, METRIC_SAMPLES)
    return s.where(F.col("metric") == metric) if metric else s


def counter_increase(spark: SparkSession, base: str, range_s: int = 300,
                     start: datetime = GRID_START, end: datetime = GRID_END) -> DataFrame:
    """Per-series counter increase over the trailing range at each 15 s tick."""
    inc = M.counter_increase(_samples(spark, base), M.SERIES_COLUMNS, range_s, start, end)
    return inc.select(*[F.col(f"series.{c}").alias(c) for c in M.SERIES_COLUMNS], "t", "increase")


def events_per_second_panel(spark: SparkSession, base: str,
                            as_of: datetime = PANEL_AS_OF) -> DataFrame:
    """5-minute rate of every security event counter series over the last 24 hours."""
    start = as_of - timedelta(hours=24) + timedelta(seconds=M.STEP_SECONDS)
    inc = M.counter_increase(_samples(spark, base, EVENTS_TOTAL), M.LABELS, 300, start, as_of)
    return inc.select(*[F.col(f"series.{c}").alias(c) for c in M.LABELS], "t",
                      (F.col("increase") / 300.0).alias("rate"))


def threat_level_panel(spark: SparkSession, base: str) -> DataFrame:
    """Latest counter values summed by threat level at each tick (5-minute lookback)."""
    latest = M.latest_values(_samples(spark, base, EVENTS_TOTAL), M.LABELS, 300,
                             GRID_START, GRID_END)
    return latest.groupBy("t", F.col("series.threat_level").alias("threat_level")) \
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("series_count"))


def top_source_ips_panel(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten source addresses with the highest summed one-hour rate at each tick.

    Ranking runs per tick (``row_number`` over a partition of one tick), which
    Spark limits per group before sorting; sums are compared rounded to nine
    decimals with ties by address, nulls last.
    """
    inc = M.counter_increase(_samples(spark, base, EVENTS_TOTAL), M.LABELS, 3600,
                             GRID_START, GRID_END)
    sums = inc.groupBy("t", F.col("series.source_ip").alias("source_ip")) \
        .agg(F.sum(F.col("increase") / 3600.0).alias("rate"))
    w = Window.partitionBy("t").orderBy(F.round("rate", 9).desc(), F.col("source_ip").asc_nulls_last())
    return sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("t", "rank", "source_ip", "rate")


def _alert(evals: DataFrame, hold_s: int, name: str, severity: str, summary: str,
           unit: str) -> DataFrame:
    held = M.hold(evals, "series", hold_s, GRID_START)
    return held.select(
        F.lit(name).alias("alertname"), F.col("series.instance").alias("instance"),
        F.col("series.threat_level").alias("threat_level"),
        F.col("series.source_ip").alias("source_ip"), "t", "state", "active_since", "value",
        F.lit(severity).alias("alert_severity"), F.lit(summary).alias("summary"),
        F.concat(F.col("value").cast("string"), F.lit(unit)).alias("description"))


def high_threat_evaluations(samples: DataFrame, threshold: float = 10.0) -> DataFrame:
    """True ticks of HighThreatEvents: a critical series' 5-minute rate above the threshold."""
    critical = samples.where((F.col("metric") == EVENTS_TOTAL) & (F.col("severity") == "critical"))
    inc = M.counter_increase(critical, M.LABELS, 300, GRID_START, GRID_END)
    return inc.select("series", "t", (F.col("increase") / 300.0).alias("value")) \
        .where(F.col("value") > threshold)


def anomalous_ip_evaluations(samples: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """True ticks of AnomalousIPActivity: one-hour increase of unique addresses above the threshold."""
    inc = M.counter_increase(samples.where(F.col("metric") == UNIQUE_IPS), M.LABELS, 3600,
                             GRID_START, GRID_END)
    return inc.select("series", "t", F.col("increase").alias("value")) \
        .where(F.col("value") > threshold)


HIGH_THREAT = ("HighThreatEvents", 120, "critical", "High volume of critical security events",
               " critical events/sec (5m)")
ANOMALOUS_IPS = ("AnomalousIPActivity", 300, "warning", "Unusual IP activity detected",
                 " unique source IPs in the last hour")


def high_threat_events_alert(spark: SparkSession, base: str) -> DataFrame:
    """HighThreatEvents: critical series above 10 events/s over 5 minutes, held 2 minutes."""
    name, hold_s, sev, summary, unit = HIGH_THREAT
    return _alert(high_threat_evaluations(_samples(spark, base)), hold_s, name, sev, summary, unit)


def anomalous_ip_activity_alert(spark: SparkSession, base: str) -> DataFrame:
    """AnomalousIPActivity: one-hour increase of unique addresses above 1,000, held 5 minutes."""
    name, hold_s, sev, summary, unit = ANOMALOUS_IPS
    return _alert(anomalous_ip_evaluations(_samples(spark, base)), hold_s, name, sev, summary, unit)


def event_counters(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative security event counts per severity, threat level and address at each tick."""
    ev = canonical(spark, base)
    step_us = M.STEP_SECONDS * M.MICROS
    keys = ["severity", "threat_level", "source_ip"]
    counts = ev.select("severity", threat_level(F.col("severity")).alias("threat_level"), "source_ip",
                       M.tick_of(F.col("timestamp"), M._micros(GRID_START), step_us).alias("t_us")) \
        .where(F.col("t_us") <= M._micros(COUNTER_END)) \
        .groupBy(*keys, "t_us").agg(F.count(F.lit(1)).alias("n"))
    return M.cumulative_on_grid(counts, keys, GRID_START, COUNTER_END).select(*keys, "t", "value")


def unique_source_ip_counter(spark: SparkSession, base: str) -> DataFrame:
    """Distinct source addresses seen so far at each tick.

    Each address counts at its first tick (a distributed ``min`` per address);
    only the per-tick counts, bounded by the grid, meet in one small window.
    """
    spark_ = spark
    ev = canonical(spark, base).where(F.col("source_ip").isNotNull())
    step_us = M.STEP_SECONDS * M.MICROS
    start_us, end_us = M._micros(GRID_START), M._micros(COUNTER_END)
    firsts = ev.groupBy("source_ip").agg(F.min("timestamp").alias("first_ts"))
    counts = firsts.select(M.tick_of(F.col("first_ts"), start_us, step_us).alias("t_us")) \
        .where(F.col("t_us") <= end_us).groupBy("t_us").agg(F.count(F.lit(1)).alias("n"))
    grid = spark_.range(start_us, end_us + step_us, step_us).withColumnRenamed("id", "t_us")
    w = Window.orderBy("t_us").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(counts, "t_us", "left").select(
        F.timestamp_micros("t_us").alias("t"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("double").alias("value"))


EPISODE = ["alertname", "instance", "threat_level", "source_ip", "active_since"]


def notifications(states: DataFrame, last_tick: datetime = GRID_END) -> DataFrame:
    """One row when an alert starts firing, and one when it is resolved, one step after its last tick.

    Alerts that never fire give none; those still true at ``last_tick`` are not resolved.
    """
    so_far = Window.partitionBy(*EPISODE).orderBy("t")
    tick = F.struct("t", "value", "peak_value")
    episodes = states.withColumn("peak_value", F.max("value").over(so_far)) \
        .groupBy(*EPISODE, "alert_severity", "summary").agg(
            F.min(F.when(F.col("state") == "firing", tick)).alias("first"), F.max(tick).alias("last")) \
        .where(F.col("first").isNotNull())
    after = F.col("last.t") + F.make_dt_interval(secs=F.lit(M.STEP_SECONDS))
    events = F.array(
        F.struct(F.lit("firing").alias("status"), F.col("first.t").alias("t"), F.col("first.value").alias("value"),
                 F.col("first.peak_value").alias("peak_value")),
        F.when(F.col("last.t") < F.lit(last_tick),
               F.struct(F.lit("resolved").alias("status"), after.alias("t"), F.col("last.value").alias("value"),
                        F.col("last.peak_value").alias("peak_value"))))
    return episodes.select("*", F.explode(F.array_compact(events)).alias("n")).select(
        *EPISODE, "n.*", "alert_severity", "summary")


def notify(found: DataFrame, topic_path: str, topic: str = "alert-notifications") -> None:
    """Write notifications as JSON bus records, leaving out those that a run before has sent."""
    records = to_topic_records(found, topic).withColumn("id", F.sha2("value", 256))
    sent = found.sparkSession.read.schema(records.schema).option("ignoreMissingFiles", "true")
    path = f"{topic_path.rstrip('/')}/{topic}"
    records.limit(0).write.mode("append").parquet(path)  # the first run finds an empty topic
    records.join(sent.parquet(path).select("id"), "id", "left_anti").select(*records.columns) \
        .write.mode("append").parquet(path)


def alert_notifications(spark: SparkSession, base: str, topic_path: str | None = None) -> DataFrame:
    """What the alert receiver gets: each alert's start and end, also sent to its topic."""
    states = high_threat_events_alert(spark, base).unionByName(anomalous_ip_activity_alert(spark, base))
    found = written(notifications(states), "notifications")
    notify(found, topic_path or kept_dir(spark, "bus"))
    return found


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the ``metric_samples`` table that state what the
# counter jobs return; the test suite compares the jobs with them.

def _increase_sql(where: str, labels: list[str], range_s: int, start: datetime,
                  end: datetime) -> str:
    keys = ", ".join(labels)
    r_us = range_s * M.MICROS
    return f"""
WITH s AS (
  SELECT DISTINCT {keys}, ts, value FROM metric_samples WHERE {where}
), p AS (
  SELECT *, epoch_us(ts) AS us,
         lag(value) OVER (PARTITION BY {keys} ORDER BY ts) AS prev_value FROM s
), q AS (
  SELECT *, sum(CASE WHEN value < prev_value THEN prev_value ELSE 0 END)
              OVER (PARTITION BY {keys} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS resets FROM p
), ticks AS (
  SELECT unnest(range({M._micros(start)}, {M._micros(end)} + 1, {M.STEP_SECONDS * M.MICROS})) AS t_us
), w AS (
  SELECT q.*, ticks.t_us FROM q JOIN ticks ON q.us > ticks.t_us - {r_us} AND q.us <= ticks.t_us
), g AS (
  SELECT {keys}, t_us, count(*) AS n,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v,
         min(us) AS a_us, max(us) AS b_us,
         arg_min(resets, us) AS a_res, arg_max(resets, us) AS b_res
  FROM w GROUP BY ALL HAVING count(*) >= 2
), x AS (
  SELECT *, last_v - first_v + (b_res - a_res) AS delta,
         (b_us - a_us) / 1e6 AS span,
         (b_us - a_us) / 1e6 / (n - 1) AS avg_gap,
         (a_us - (t_us - {r_us})) / 1e6 AS head0,
         (t_us - b_us) / 1e6 AS tail0
  FROM g
), y AS (
  SELECT *, CASE WHEN head0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE tail0 END AS tail
  FROM x
)
SELECT {keys}, make_timestamp(t_us) AS t,
       delta * (span + CASE WHEN delta > 0 AND first_v >= 0
                            THEN least(head1, span * first_v / delta) ELSE head1 END
                     + tail) / span AS increase
FROM y"""


COUNTER_INCREASE_SQL = _increase_sql("true", M.SERIES_COLUMNS, 300, GRID_START, GRID_END)

EVENTS_PER_SECOND_PANEL_SQL = f"""
SELECT instance, severity, threat_level, source_ip, t, increase / 300.0 AS rate FROM (
{_increase_sql("metric = 'security_events_total'", M.LABELS, 300,
               PANEL_AS_OF - timedelta(hours=24) + timedelta(seconds=M.STEP_SECONDS), PANEL_AS_OF)}
)"""

TOP_SOURCE_IPS_PANEL_SQL = f"""
WITH inc AS (
{_increase_sql("metric = 'security_events_total'", M.LABELS, 3600, GRID_START, GRID_END)}
), sums AS (
  SELECT t, source_ip, sum(increase / 3600.0) AS rate FROM inc GROUP BY ALL
), ranked AS (
  SELECT t, row_number() OVER (PARTITION BY t ORDER BY round(rate, 9) DESC,
                               source_ip ASC NULLS LAST) AS rank, source_ip, rate FROM sums
)
SELECT t, CAST(rank AS INTEGER) AS rank, source_ip, rate FROM ranked WHERE rank <= 10"""

THREAT_LEVEL_PANEL_SQL = f"""
WITH s AS (
  SELECT DISTINCT instance, severity, threat_level, source_ip, ts, value
  FROM metric_samples WHERE metric = 'security_events_total'
), ticks AS (
  SELECT unnest(range({M._micros(GRID_START)}, {M._micros(GRID_END)} + 1,
                      {M.STEP_SECONDS * M.MICROS})) AS t_us
), latest AS (
  SELECT instance, severity, threat_level, source_ip, t_us, arg_max(value, ts) AS v
  FROM s JOIN ticks ON epoch_us(s.ts) > ticks.t_us - 300000000 AND epoch_us(s.ts) <= ticks.t_us
  GROUP BY ALL
)
SELECT make_timestamp(t_us) AS t, threat_level, sum(v) AS value, count(*) AS series_count
FROM latest GROUP BY ALL"""


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "counter_increase",
    "events_per_second_panel",
    "threat_level_panel",
    "top_source_ips_panel",
    "high_threat_events_alert",
    "anomalous_ip_activity_alert",
    "alert_notifications",
    "event_counters",
    "unique_source_ip_counter",
]
