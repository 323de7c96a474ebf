"""Streaming runs of the rollups, chains and alert rules, with their repair.

The bus messages feed one table of canonical events, which the other streams
tail.  Each stream keeps its position and results in a folder of its own under
the shared work space, so another run goes on where the last one stopped.  What
a stream still holds open, or closed before late rows came, is computed by the
batch operators for these windows or addresses only, so the returned rows equal
the batch result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.functions.severity import is_threat
from honeyflow.operators import rollups as R
from honeyflow.operators.chains import attack_chains as batch_chains
from honeyflow.operators.chains import finish_chains
from honeyflow.operators.watermarks import late_events
from honeyflow.plans import metrics as PM
from honeyflow.plans.archive import EVENTS, event_table, typed_events
from honeyflow.session import configure, job_store
from honeyflow.sources.streams import read_parquet_stream, read_stored
from honeyflow.sources.tables import METRIC_SAMPLES, TECHNIQUE_MAP, TOPIC_MESSAGES, load, table_path
from honeyflow.streaming import alerts as SA
from honeyflow.streaming import jobs as SJ

def summary_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The hourly summary kept as one appended partial per micro-batch, merged on read."""
    store = event_table(spark, base)
    events = read_parquet_stream(spark, f"{store}/events", EVENTS, max_files_per_trigger)
    SJ.summary_partials_stream(events, f"{store}/summary", f"{store}/summary-position").awaitTermination()
    partials = R.summary_partials(spark.createDataFrame([], EVENTS)).schema
    return R.finish_summary(read_stored(spark, f"{store}/summary", partials))


def closed_results(events: DataFrame, results: DataFrame, arriving: DataFrame, arriving_key: Column, results_key: Column,
                   store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run a stream of closed results; returns those that are final, and the events to compute the rest from.

    ``arriving`` are the streamed rows that ``results`` counts in ``n_rows``, and
    the keys tell which belong together.  ``events`` is the table behind both.
    """
    spark = events.sparkSession
    queries = [SJ.start_parquet(results, f"{store}/closed", f"{store}/position"),
               SJ.count_arrivals(arriving, arriving_key, f"{store}/arrived", f"{store}/arrived-position")]
    for query in queries:
        query.awaitTermination()
    closed = read_stored(spark, f"{store}/closed", results.schema)
    touched = SJ.lacking(read_stored(spark, f"{store}/arrived", SJ.ARRIVALS), closed, results_key)
    final = closed.join(touched, results_key.cast("string") == touched["key"], "left_anti").drop("n_rows")
    return final, events.join(touched, arriving_key.cast("string") == touched["key"], "left_semi"), touched


def _windowed(spark: SparkSession, base: str, name: str, unit: str, stream: Callable[[DataFrame], DataFrame],
              batch: Callable[[DataFrame], DataFrame], counted: Column, max_files_per_trigger: int | None) -> DataFrame:
    store = event_table(spark, base)
    arriving = read_parquet_stream(spark, f"{store}/events", EVENTS, max_files_per_trigger)
    final, rest, _ = closed_results(read_stored(spark, f"{store}/events", EVENTS), stream(arriving), arriving.where(counted),
                                    F.date_trunc(unit, "timestamp"), F.col("time"), f"{store}/{name}")
    return final.unionByName(batch(rest))


def hourly_events_stream(spark: SparkSession, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly mean and maximum of minute counts, emitted as each hour closes."""
    return _windowed(spark, base, "hourly-events", "hour", SJ.hourly_rollup_stream,
                     lambda ev: R.hourly_events(R.event_points(ev)), F.lit(True), max_files_per_trigger)


def daily_threats_stream(spark: SparkSession, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily threat totals and mean risk, emitted as each UTC day closes."""
    return _windowed(spark, base, "daily-threats", "day", SJ.daily_threat_stream,
                     lambda ev: R.daily_threats(R.threat_points(ev)), is_threat(F.col("severity")), max_files_per_trigger)


def attack_chains_stream(spark: SparkSession, base: str, gap_s: int = 1800,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Attack chains kept as per-address session state, appended when a session closes.

    Addresses with an open session or late events get their chains from the batch job.
    """
    store = event_table(spark, base)
    arriving = read_parquet_stream(spark, f"{store}/events", EVENTS, max_files_per_trigger)
    final, rest, _ = closed_results(read_stored(spark, f"{store}/events", EVENTS), SJ.chain_sessions_stream(arriving, gap_s),
                                    arriving.where("source_ip is not null"), F.col("source_ip"), F.col("source_ip"),
                                    f"{store}/chains-{gap_s}")
    techniques = load(spark, base, TECHNIQUE_MAP)
    return finish_chains(final, techniques).unionByName(batch_chains(rest, techniques, gap_s))


def alert_hold_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                      delay: str = "25 hours") -> DataFrame:
    """Both alert rules evaluated on the sample stream, with each series' state kept between micro-batches.

    Samples of the evaluated day may come in any order within ``delay``.  A last
    sample after its end lets the watermark pass every tick, so the stream
    itself evaluates them all.  Alerts that start firing or are resolved go to
    the topic in the ``notifications`` folder beside the stream's checkpoint.
    """
    source = table_path(base, METRIC_SAMPLES)
    store = job_store(configure(spark), "alert-states", source)
    samples = read_parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    after = F.lit(PM.GRID_END) + F.expr(f"interval {delay}") + F.expr("interval 1 minute")
    columns = [after.alias(f.name) if f.name == "ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in samples.schema]
    spark.range(1).select(*columns).write.mode("ignore").parquet(f"{store}/end")
    samples = samples.unionByName(read_parquet_stream(spark, f"{store}/end", samples.schema))
    evaluations = SA.alert_stream(samples, PM.GRID_START, PM.GRID_END, delay)
    SA.hold_alerts(evaluations, f"{store}/states", f"{store}/notifications", f"{store}/position").awaitTermination()
    return spark.read.schema(SA.STATE_COLUMNS).parquet(f"{store}/states").drop("batch_id")


def watermark_losses(spark: SparkSession, base: str, delays: tuple[int, ...] = (0, 1, 10, 60, 360, 1440)) -> DataFrame:
    """What each watermark delay, in minutes, would cost the burst windows: dropped events and incomplete windows."""
    return late_events(typed_events(load(spark, base, TOPIC_MESSAGES)), list(delays))


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "summary_stream",
    "hourly_events_stream",
    "daily_threats_stream",
    "attack_chains_stream",
    "alert_hold_stream",
    "watermark_losses",
]
