"""Threat-level predictions per event, learned from the triaged events of earlier months.

Labelled events are filed as training records by month.  The model is a table
of how often each threat level followed from what kind of event it was: counts
per feed and event type, smoothed with those of the whole feed, and these with
those of all feeds.  An event meets only the counts of the months before its
own, so a prediction never looks ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.operators import documents as D
from honeyflow.operators.triage import triage
from honeyflow.plans.archive import typed_events
from honeyflow.session import work_dir, written
from honeyflow.sources.sinks import write_topic
from honeyflow.sources.tables import TOPIC_MESSAGES, load

PREDICTION_TOPIC = "ml-predictions"
LEVELS = ["high", "medium", "low"]
WEIGHT = 5.0  # how many events the wider group's shares count for


def labelled(events: DataFrame) -> DataFrame:
    """What the model sees of each event, its month, and its triage as label (null without a severity)."""
    return events.select("event_key", "timestamp", F.trunc("timestamp", "month").alias("month"), "source_type", "event_type",
                         F.when(F.col("severity").isNotNull(), triage(F.col("severity"))[0]).alias("label"))


def _earlier(events: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """For each group and month with events: labels of each level in the months before."""
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = events.groupBy(*keys, "month").agg(*[F.count_if(F.col("label") == x).alias(x) for x in LEVELS])
    return monthly.select(*keys, "month", *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(prefix + x) for x in LEVELS])


def predict(events: DataFrame) -> DataFrame:
    """``(event_key, timestamp, threat_level, confidence)`` for events with a label in an earlier month.

    Takes the rows of ``labelled``.  Confidence is the model's share of the
    level; equal shares go to the higher level.
    """
    # The counts are few rows: one per feed, event type and month.
    kinds = _earlier(events, ["source_type", "event_type"], "kind_")
    feeds = _earlier(events, ["source_type"], "feed_")
    total = _earlier(events, [], "all_").where(" + ".join("all_" + x for x in LEVELS) + " > 0")

    def shares(prefix: str, wider: list[Column]) -> list[Column]:
        n = sum((F.col(prefix + x) for x in LEVELS), F.lit(0))
        return [(F.col(prefix + x) + WEIGHT * w) / (n + WEIGHT) for x, w in zip(LEVELS, wider)]

    share = shares("kind_", shares("feed_", shares("all_", [F.lit(1 / len(LEVELS))] * len(LEVELS))))
    model = kinds.join(feeds, ["source_type", "month"]).join(total, "month").select(
        F.col("source_type").alias("s"), F.col("event_type").alias("e"), F.col("month").alias("m"),
        F.array(*share).alias("shares"))
    best = F.array_max("shares")
    return events.join(model, (F.col("source_type") == F.col("s")) & F.col("event_type").eqNullSafe(F.col("e"))
                       & (F.col("month") == F.col("m"))).select(
        "event_key", "timestamp",
        F.element_at(F.array(*map(F.lit, LEVELS)), F.array_position("shares", best).cast("int")).alias("threat_level"),
        best.alias("confidence"))


def ml_threat_predictions(spark: SparkSession, base: str) -> DataFrame:
    """A predicted threat level per event, also published as JSON to ``ml-predictions``."""
    records = work_dir(spark, "ml-training")
    labelled(typed_events(load(spark, base, TOPIC_MESSAGES), D.SOURCE_TOPICS)) \
        .withColumn("filed", F.date_format("month", "yyyy-MM")).write.partitionBy("filed").parquet(records)
    predictions = written(predict(spark.read.parquet(records).drop("filed")), "predictions")
    write_topic(predictions, work_dir(spark, "bus"), PREDICTION_TOPIC)
    return predictions


# Jobs of this module, each (spark, data_dir) -> DataFrame.
JOBS = [
    "ml_threat_predictions",
]
