"""Counter series: increase and rate over trailing ranges, panels and alert rules.

Evaluating a trailing range at every 15-second tick by copying each sample
into every window it falls in multiplies the data by range/step (240 for one
hour).  Instead, for each tick only the first and the last sample inside
``(t - R, t]`` matter, plus the sum of counter resets between them:

* a sample is the *last* in range for the ticks in ``[ts_i, min(ts_next, ts_i + R))``;
* it is the *first* in range for the ticks in ``[max(ts_prev + R, ts_i), ts_i + R)``;
* resets between positions ``a`` and ``b`` are ``C_b - C_a`` for the running
  sum ``C`` of the value before each drop.

Each sample therefore emits about one tick per role, and a grouping on
``(series, t)`` pairs first and last.  The only window function is per series,
ordered by time, and a series holds one sample per scrape, so its size is
bounded by the time span, not by the data set.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_SECONDS = 15
LABELS = ["instance", "severity", "threat_level", "source_ip"]
SERIES_COLUMNS = ["metric"] + LABELS
MICROS = 1_000_000


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def _micros(dt: datetime) -> int:
    return int(dt.timestamp()) * MICROS + dt.microsecond


def in_reach(samples: DataFrame, range_s: int, start: datetime, end: datetime) -> DataFrame:
    """The samples that a trailing range can hold at some tick; the scan skips all others."""
    return samples.where((F.col("ts") > F.lit(start - timedelta(seconds=range_s))) & (F.col("ts") <= F.lit(end)))


def sequence_samples(samples: DataFrame, series_cols: list[str]) -> DataFrame:
    """One row per series and time with position, neighbours and running reset sum.

    Copies (same labels and time) count once.  Adds ``series`` (a struct
    key in which nulls compare equal), ``us`` (time in microseconds),
    ``pos``, ``prev_us``, ``next_us`` and ``resets`` (running sum of the
    value before each decrease).
    """
    keyed = samples.select(F.struct(*series_cols).alias("series"), "ts", "value") \
        .dropDuplicates(["series", "ts"])
    w = Window.partitionBy("series").orderBy("ts")
    prev_value = F.lag("value").over(w)
    staged = keyed.select(
        "series", "value", F.unix_micros("ts").alias("us"),
        F.row_number().over(w).alias("pos"),
        F.unix_micros(F.lag("ts").over(w)).alias("prev_us"),
        F.unix_micros(F.lead("ts").over(w)).alias("next_us"),
        F.when(F.col("value") < prev_value, prev_value).otherwise(F.lit(0.0)).alias("_drop"))
    running = Window.partitionBy("series").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn("resets", F.sum("_drop").over(running)).drop("_drop")


def _ticks(lo_us: Column, hi_excl_us: Column, start_us: int, end_us: int,
           step_us: int) -> Column:
    """Grid ticks (microseconds) in ``[lo, hi)`` and within ``[start, end]``."""
    lo = F.greatest(lo_us, F.lit(start_us))
    hi = F.least(hi_excl_us - 1, F.lit(end_us))
    first = F.ceil(lo / F.lit(step_us)).cast("bigint") * step_us
    last = F.floor(hi / F.lit(step_us)).cast("bigint") * step_us
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us).cast("bigint"))) \
        .otherwise(F.array().cast("array<bigint>"))


def last_in_range(seq: DataFrame, range_s: int, start: datetime, end: datetime,
                  step_s: int = STEP_SECONDS) -> DataFrame:
    """Per series and tick t: the latest sample in ``(t - R, t]`` (``pos``, ``us``, ``value``, ``resets``)."""
    r = range_s * MICROS
    hi = F.coalesce(F.least(F.col("next_us"), F.col("us") + r), F.col("us") + r)
    return seq.select("series", "pos", "us", "value", "resets",
                      F.explode(_ticks(F.col("us"), hi, _micros(start), _micros(end),
                                       step_s * MICROS)).alias("t_us"))


def counter_increase(samples: DataFrame, series_cols: list[str], range_s: int,
                     start: datetime, end: datetime, step_s: int = STEP_SECONDS) -> DataFrame:
    """Reset-corrected, edge-extrapolated increase per series and grid tick.

    Returns ``series`` (struct), ``t`` and ``increase``; ticks with fewer than
    two samples in ``(t - R, t]`` have no row.  Times are in seconds:
    ``delta = last - first + resets``; ``head`` and ``tail`` are the gaps to
    the range edges, each replaced by half the mean sample spacing when it is
    at least 1.1 times that spacing; ``head`` is capped by the time the counter
    would take to grow from zero; ``increase = delta * (span + head + tail) / span``.

    Both roles of a sample are emitted in one pass and paired by a grouping on
    ``(series, t)``; the data is already hash-partitioned by series for the
    sequencing window, so the grouping needs no further shuffle.
    """
    seq = sequence_samples(in_reach(samples, range_s, start, end), series_cols)
    r = range_s * MICROS
    start_us, end_us, step_us = _micros(start), _micros(end), step_s * MICROS
    last_hi = F.coalesce(F.least(F.col("next_us"), F.col("us") + r), F.col("us") + r)
    first_lo = F.greatest(F.coalesce(F.col("prev_us") + r, F.col("us")), F.col("us"))
    roles = F.concat(
        F.transform(_ticks(first_lo, F.col("us") + r, start_us, end_us, step_us),
                    lambda t: F.struct(t.alias("t_us"), F.lit(True).alias("first"))),
        F.transform(_ticks(F.col("us"), last_hi, start_us, end_us, step_us),
                    lambda t: F.struct(t.alias("t_us"), F.lit(False).alias("first"))))
    emitted = seq.select("series", "pos", "us", "value", "resets", F.explode(roles).alias("role"))
    first = F.col("role.first")
    pair = emitted.groupBy("series", F.col("role.t_us").alias("t_us")).agg(
        F.max(F.when(first, F.col("pos"))).alias("a_pos"),
        F.max(F.when(first, F.col("us"))).alias("a_us"),
        F.max(F.when(first, F.col("value"))).alias("first"),
        F.max(F.when(first, F.col("resets"))).alias("a_resets"),
        F.max(F.when(~first, F.col("pos"))).alias("b_pos"),
        F.max(F.when(~first, F.col("us"))).alias("b_us"),
        F.max(F.when(~first, F.col("value"))).alias("last"),
        F.max(F.when(~first, F.col("resets"))).alias("b_resets")
    ).where(F.col("b_pos") > F.col("a_pos"))
    n = (F.col("b_pos") - F.col("a_pos") + 1).cast("double")
    delta = F.col("last") - F.col("first") + (F.col("b_resets") - F.col("a_resets"))
    span = (F.col("b_us") - F.col("a_us")) / F.lit(float(MICROS))
    avg = span / (n - 1)
    head0 = (F.col("a_us") - (F.col("t_us") - r)) / F.lit(float(MICROS))
    tail0 = (F.col("t_us") - F.col("b_us")) / F.lit(float(MICROS))
    staged = pair.select(
        "series", "t_us", F.col("first"), delta.alias("delta"), span.alias("span"),
        avg.alias("avg"), head0.alias("head0"), tail0.alias("tail0"))
    head1 = F.when(F.col("head0") >= F.col("avg") * 1.1, F.col("avg") / 2).otherwise(F.col("head0"))
    tail = F.when(F.col("tail0") >= F.col("avg") * 1.1, F.col("avg") / 2).otherwise(F.col("tail0"))
    to_zero = F.col("span") * F.col("first") / F.col("delta")
    head = F.when((F.col("delta") > 0) & (F.col("first") >= 0), F.least(head1, to_zero)) \
        .otherwise(head1)
    increase = F.col("delta") * (F.col("span") + head + tail) / F.col("span")
    return staged.select("series", F.timestamp_micros("t_us").alias("t"),
                         increase.alias("increase"))


def latest_values(samples: DataFrame, series_cols: list[str], lookback_s: int,
                  start: datetime, end: datetime, step_s: int = STEP_SECONDS) -> DataFrame:
    """Per series and tick: the latest sample value in ``(t - lookback, t]``."""
    seq = sequence_samples(in_reach(samples, lookback_s, start, end), series_cols)
    return last_in_range(seq, lookback_s, start, end, step_s).select(
        "series", F.timestamp_micros("t_us").alias("t"), "value")


def hold(evaluations: DataFrame, key: str, hold_s: int, start: datetime,
         step_s: int = STEP_SECONDS) -> DataFrame:
    """Pending/firing state for rows whose condition is true (gaps and islands).

    ``evaluations`` holds only the true ticks.  Consecutive grid ticks form a
    run; a false or missing tick ends it.  ``active_since`` is the run's first
    tick and the state is ``firing`` once ``t - active_since >= hold``.
    """
    k = ((F.unix_micros("t") - _micros(start)) / (step_s * MICROS)).cast("bigint")
    w = Window.partitionBy(key).orderBy("t")
    runs = evaluations.withColumn("_grp", k - F.row_number().over(w))
    active = F.min("t").over(Window.partitionBy(key, "_grp"))
    return runs.withColumn("active_since", active).drop("_grp").withColumn(
        "state", F.when(F.unix_micros("t") - F.unix_micros("active_since") >= hold_s * MICROS,
                        "firing").otherwise("pending"))


# ---------------------------------------------------------------- counters from events

def tick_of(ts: Column, start_us: int, step_us: int) -> Column:
    """The first grid tick at or after ``ts`` (microseconds), never before ``start``."""
    us = F.unix_micros(ts)
    return F.greatest(F.ceil(us / F.lit(step_us)).cast("bigint") * step_us, F.lit(start_us))


def cumulative_on_grid(counts: DataFrame, keys: list[str], start: datetime, end: datetime,
                       step_s: int = STEP_SECONDS) -> DataFrame:
    """Step counts per key and tick into cumulative values at every later tick.

    ``counts`` holds ``(*keys, t_us, n)``: ``n`` new items first counted at
    tick ``t_us``.  A running sum per key gives the value at each counted
    tick; each value then holds until the key's next counted tick, and is
    exploded over those ticks (as timestamps, flat columns) after the
    shuffle, so the grid itself is never shuffled.  A few bytes of counts
    become thousands of rows, so the keys are dealt over all shuffle
    partitions, however small these look.  Returns ``(*keys, t, value)``.
    """
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step_us = step_s * MICROS
    end_us = _micros(end)
    w = Window.partitionBy(*keys).orderBy("t_us")
    stepped = counts.repartition(tasks, *keys).select(
        *keys, "t_us",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("value"),
        F.coalesce(F.lead("t_us").over(w), F.lit(end_us + step_us)).alias("_next"))
    ticks = F.sequence(F.timestamp_micros("t_us"), F.timestamp_micros(F.col("_next") - step_us),
                       F.expr(f"INTERVAL {step_s} SECONDS"))
    return stepped.select(*keys, F.explode(ticks).alias("t"), "value")
