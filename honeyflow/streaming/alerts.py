"""Alert rules evaluated on a stream of counter samples, with state per series.

A stateful processor holds, for each rule and series, the samples that can
still fall in a future range, the last evaluated tick and the current run of
true ticks.  A tick is evaluated once the event-time watermark has passed it, so
every tick is evaluated exactly once and in order, whatever the batching.  A
timer at each series' next tick has it evaluated even if it sends no more
samples: its alert is resolved then, and once no later tick can hold a value
its state is removed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import datetime
from typing import Any, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from honeyflow.sources.streams import to_topic_records

# The evaluator runs in Python workers; ship this module's code with it so
# workers need only numpy and pandas, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000


@dataclass(frozen=True)
class Rule:
    name: str
    metric: str
    severity_label: str | None
    range_s: int
    divisor: float
    threshold: float
    hold_s: int
    alert_severity: str
    summary: str
    unit: str


# The two alert rules: HighThreatEvents on the 5-minute rate of critical
# series, AnomalousIPActivity on the one-hour increase of unique addresses.
HIGH_THREAT_RULE = Rule("HighThreatEvents", "security_events_total", "critical", 300, 300.0, 10.0,
                        120, "critical", "High volume of critical security events",
                        " critical events/sec (5m)")
ANOMALOUS_IP_RULE = Rule("AnomalousIPActivity", "unique_source_ips", None, 3600, 1.0, 1000.0,
                         300, "warning", "Unusual IP activity detected",
                         " unique source IPs in the last hour")
RULES = [HIGH_THREAT_RULE, ANOMALOUS_IP_RULE]

KEY_COLUMNS = ["alertname", "instance", "severity", "threat_level", "source_ip"]
STATE_COLUMNS = ("alertname string, instance string, threat_level string, source_ip string, t timestamp, state string, "
                 "active_since timestamp, value double, alert_severity string, summary string, description string")
# A notice marks the tick at which an alert starts firing or is resolved.
OUTPUT_SCHEMA = STATE_COLUMNS + ", peak_value double, notice string"
HELD_SCHEMA = ("ts array<bigint>, v array<double>, last_eval bigint, run_start bigint, last_true bigint, "
               "last_value double, peak double, last_sample bigint")
NOTIFICATION = ["alertname", "instance", "threat_level", "source_ip", "active_since", "status", "t", "value", "peak_value",
                "alert_severity", "summary"]
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def rule_samples(samples: DataFrame, rules=RULES) -> DataFrame:
    """Each sample once for every rule that it feeds."""
    feeds = [F.when((F.col("metric") == r.metric) & (F.lit(True) if r.severity_label is None else F.col("severity") == r.severity_label),
                    F.lit(r.name)) for r in rules]
    return samples.select(F.explode(F.array_compact(F.array(*feeds))).alias("alertname"), "instance", "severity",
                          "threat_level", "source_ip", "ts", "value")


def increases(ts: np.ndarray, v: np.ndarray, ticks: np.ndarray, range_us: int) -> np.ndarray:
    """Extrapolated counter increase at each tick; NaN where fewer than two samples."""
    out = np.full(len(ticks), np.nan)
    if len(ts) < 2 or len(ticks) == 0:
        return out
    drops = np.zeros(len(v))
    drops[1:] = np.where(v[1:] < v[:-1], v[:-1], 0.0)
    resets = np.cumsum(drops)
    a = np.searchsorted(ts, ticks - range_us, side="right")
    b = np.searchsorted(ts, ticks, side="right") - 1
    ok = (b - a + 1) >= 2
    a, b, t = a[ok], b[ok], ticks[ok]
    first, last = v[a], v[b]
    delta = last - first + (resets[b] - resets[a])
    span = (ts[b] - ts[a]) / MICROS
    avg = span / (b - a)
    head = (ts[a] - (t - range_us)) / MICROS
    tail = (t - ts[b]) / MICROS
    head = np.where(head >= 1.1 * avg, avg / 2, head)
    tail = np.where(tail >= 1.1 * avg, avg / 2, tail)
    with np.errstate(divide="ignore", invalid="ignore"):
        to_zero = span * first / delta
    head = np.where((delta > 0) & (first >= 0), np.minimum(head, to_zero), head)
    out[ok] = delta * (span + head + tail) / span
    return out


def to_micros(values: pd.Series) -> np.ndarray:
    """Timestamps from Arrow (naive or zoned) as microseconds since the epoch."""
    stamps = pd.to_datetime(values, utc=True)
    return ((stamps - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).to_numpy(np.int64)


class AlertHolder(StatefulProcessor):
    """Evaluates the ticks of a grid for one rule and series at a time."""

    def __init__(self, grid_start: datetime, grid_end: datetime, step_s: int = 15, rules=RULES):
        self.start_us, self.end_us = (int(t.timestamp()) * MICROS for t in (grid_start, grid_end))
        self.step_us = step_s * MICROS
        self.rules = {r.name: r for r in rules}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", HELD_SCHEMA)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        return self._evaluate(key, np.concatenate([to_micros(f["ts"]) for f in frames]),
                              np.concatenate([f["value"].to_numpy(dtype=float) for f in frames]), timerValues)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        return self._evaluate(key, np.array([], np.int64), np.array([]), timerValues)

    def close(self) -> None:
        pass

    def _evaluate(self, key: Any, ts: np.ndarray, v: np.ndarray, timers: Any) -> Iterator[pd.DataFrame]:
        rule, step = self.rules[key[0]], self.step_us
        range_us = rule.range_s * MICROS
        last_eval = run_start = last_true = last_value = peak = last_sample = None
        if self.held.exists():
            ts0, v0, last_eval, run_start, last_true, last_value, peak, last_sample = self.held.get()
            ts, v = np.concatenate([np.array(ts0, np.int64), ts]), np.concatenate([np.array(v0, float), v])
        elif not len(ts):
            return
        if len(ts):
            ts, first = np.unique(ts, return_index=True)
            v, last_sample = v[first], int(ts[-1])
        if last_eval is None:  # no tick before a new series' first sample can have a value
            last_eval = max(self.start_us, int(ts[0]) // step * step) - step

        horizon = min(self.end_us, timers.getCurrentWatermarkInMs() * 1000 // step * step)
        ticks = np.arange(last_eval + step, horizon + 1, step, dtype=np.int64)
        rows = []
        for t, value in zip(ticks.tolist(), (increases(ts, v, ticks, range_us) / rule.divisor).tolist()):
            running = last_true == t - step
            if value > rule.threshold:
                run_start, peak = (run_start, max(peak, value)) if running else (t, value)
                held_for = t - run_start
                firing = held_for >= rule.hold_s * MICROS
                starts = firing and held_for - step < rule.hold_s * MICROS
                rows.append((t, "firing" if firing else "pending", run_start, value, peak, "firing" if starts else None))
                last_true, last_value = t, value
            elif running and last_true - run_start >= rule.hold_s * MICROS:
                rows.append((t, "resolved", run_start, last_value, peak, "resolved"))
        last_eval = max(last_eval, horizon)
        upcoming = last_eval + step
        if last_eval >= self.end_us or last_sample <= upcoming - range_us:
            self.held.clear()  # no later tick can have a value until new samples arrive
        else:
            live = ts > upcoming - range_us
            self.held.update((ts[live].tolist(), v[live].tolist(), last_eval, run_start, last_true, last_value, peak, last_sample))
            self.handle.registerTimer(upcoming // 1000)
        if rows:
            at, state, since, value, peaks, notice = zip(*rows)
            yield pd.DataFrame({
                "alertname": rule.name, "instance": key[1], "threat_level": key[3], "source_ip": key[4],
                "t": pd.to_datetime(at, unit="us"), "state": state, "active_since": pd.to_datetime(since, unit="us"), "value": value,
                "alert_severity": rule.alert_severity, "summary": rule.summary,
                "description": [f"{x}{rule.unit}" for x in value], "peak_value": peaks, "notice": notice})


def alert_stream(samples: DataFrame, grid_start: datetime, grid_end: datetime, delay: str = "2 minutes", rules=RULES) -> DataFrame:
    """Alert evaluations: ticks whose condition is true, pending or firing, and the ticks that resolve fired alerts.

    All samples move the watermark, whether a rule reads them or not.
    """
    return rule_samples(samples.withWatermark("ts", delay), rules).groupBy(*KEY_COLUMNS).transformWithStateInPandas(
        AlertHolder(grid_start, grid_end, rules=rules), OUTPUT_SCHEMA, "Append", "EventTime")


def hold_alerts(evaluations: DataFrame, states_path: str, topic_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the evaluations of ``alert_stream`` and send each alert's start and end to the alert receiver's topic.

    Every micro-batch has a folder of its own, so one that runs again sends nothing twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("state <> 'resolved'").drop("peak_value", "notice").write.mode("overwrite").parquet(f"{states_path}/batch_id={batch_id}")
        notices = batch.where("notice is not null").withColumn("status", F.col("notice")).select(*NOTIFICATION)
        to_topic_records(notices, "alert-notifications").write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")
        batch.unpersist()

    spark = evaluations.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:  # the query keeps the settings that it starts with
        writer = evaluations.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
