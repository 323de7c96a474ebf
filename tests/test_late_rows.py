"""Results that late rows touched are computed again, and only those.  All events are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from honeyflow.operators import rollups as R
from honeyflow.plans import streams
from honeyflow.sources.streams import read_parquet_stream, read_stored
from honeyflow.streaming import jobs as SJ


def test_only_the_hour_with_a_late_row_is_computed_again(spark, tmp_path):
    table, store = str(tmp_path / "events"), str(tmp_path / "store")
    at = lambda hour, minute=0: dt.datetime(2026, 1, 6, hour, minute)

    def land(times):
        rows = [(t, "honeypot", "low", "9.9.9.9") for t in times]
        spark.createDataFrame(rows, "timestamp timestamp, source_type string, severity string, source_ip string").select(
            *[F.col(f.name) if f.name in ("timestamp", "source_type", "severity", "source_ip") else F.lit(None).cast(f.dataType).alias(f.name)
              for f in spark.createDataFrame([], streams.EVENTS).schema]).coalesce(1).write.mode("append").parquet(table)

    def run():
        arriving, events = read_parquet_stream(spark, table, streams.EVENTS), read_stored(spark, table, streams.EVENTS)
        final, rest, touched = streams.closed_results(events, SJ.hourly_rollup_stream(arriving), arriving,
                                                      F.date_trunc("hour", "timestamp"), F.col("time"), store)
        batch = lambda ev: R.hourly_events(R.event_points(ev))
        rows = lambda df: sorted(map(tuple, df.collect()))
        assert rows(final.unionByName(batch(rest))) == rows(batch(events))
        return sorted(r["key"][11:13] for r in touched.collect()), rows(read_stored(spark, f"{store}/closed", final.schema))

    land([at(1), at(1), at(1, 5), at(2), at(3), at(8)])
    assert run()[0] == ["08"]  # the other hours are closed
    land([at(2), at(10)])  # the watermark has passed the first
    touched, closed = run()
    assert touched == ["02", "10"]
    assert (at(2), "honeypot", "low", 1.0, 1) in closed  # Spark dropped the late row
    assert run() == (touched, closed)
