"""Archive decoding, template typing and the reject accounting law."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from honeyflow.operators import documents as D
from honeyflow.sources.tables import  load

T0 = dt.datetime(2026, 1, 6, 12, 0, 0)


def messages(spark, topic, values):
    rows = [(topic, 0, i, T0, None, v if isinstance(v, (bytes, type(None))) else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def test_archive_decoding_and_metadata(spark):
    df = messages(spark, "honeypot-tpot", [
        '{"a": 1, "kafka_metadata": {"x": 1}}', None, b"\xff\xfe", "", "[1]", '{"a": 1, "a": 2}'])
    df = df.unionByName(df.limit(1))
    docs = {r["offset"]: r for r in D.archive_documents(df).collect()}
    assert sorted(docs) == [0, 5]
    meta = json.loads(docs[0]["document"])["kafka_metadata"]
    assert meta == {"topic": "honeypot-tpot", "partition": 0, "offset": 0, "key": None}
    assert json.loads(docs[5]["document"])["a"] == 2
    assert docs[0]["index_name"] == "honeypot-tpot-2026.01"
    reasons = sorted(r["reason"] for r in D.message_rejects(df, ["honeypot-tpot"], "s").collect())
    assert reasons == ["empty_value", "invalid_utf8", "not_json_object", "null_value"]


def test_honeypot_template(spark):
    df = messages(spark, "honeypot-tpot", [
        '{"source_ip": "1.2.3.4", "source_port": "22", "destination_port": 22.0, "geolocation": "1.5, -2"}',
        '{"source_ip": "999.1.1.1"}',
        '{"source_ip": "2001:db8::1", "timestamp": 1767700000000, "extra_field": "v"}',
        '{"destination_port": 70000}',
        '{"geolocation": 5}',
        '{"timestamp": "yesterday"}',
        '{"geolocation": {"country": "X", "latitude": "1.25"}, "timestamp": "2026-01-06T10:00:00+01:00"}',
        '{"source_port": 22.5}',
    ])
    typed = D.conform_all(df, "honeypot")
    got = {r["offset"]: r for r in typed.collect()}
    assert got[0]["_failed"] is None and got[0]["source_port"] == 22 and got[0]["destination_port"] == 22
    assert (got[0]["geolocation"]["latitude"], got[0]["geolocation"]["longitude"]) == (1.5, -2.0)
    assert got[1]["_failed"] == "source_ip"
    assert got[2]["_failed"] is None and got[2]["timestamp"] == dt.datetime(2026, 1, 6, 11, 46, 40)
    assert got[2]["extra"] == {"extra_field": '"v"'}
    assert got[3]["_failed"] == "destination_port"
    assert got[4]["_failed"] == "geolocation"
    assert got[5]["_failed"] == "timestamp"
    assert got[6]["_failed"] is None and got[6]["timestamp"] == dt.datetime(2026, 1, 6, 9, 0)
    assert got[6]["geolocation"]["latitude"] == 1.25
    assert got[7]["_failed"] == "source_port"


def test_siem_template(spark):
    df = messages(spark, "siem-splunk", [
        '{"assets_affected": "es-1", "indicators": [{"type": "ip", "value": "1.1.1.1", "confidence": "0.9"}]}',
        '{"indicators": [1]}',
        '{"indicators": [{"type": "ip", "confidence": "high"}]}',
        '{"assets_affected": ["a", 2]}',
        '{"confidence": "0.5", "indicators": []}',
    ])
    got = {r["offset"]: r for r in D.conform_all(df, "siem").collect()}
    assert got[0]["_failed"] is None and got[0]["assets_affected"] == ["es-1"]
    assert got[0]["indicators"][0]["confidence"] == 0.9
    assert got[1]["_failed"] == "indicators" and got[2]["_failed"] == "indicators"
    assert got[3]["_failed"] == "assets_affected"
    assert got[4]["_failed"] is None and got[4]["confidence"] == 0.5


def test_canonical_keys_unique(spark, small):
    from honeyflow.plans.archive import canonical_security_events
    ev = canonical_security_events(spark, small)
    assert ev.count() == ev.select("event_key").distinct().count()
    assert ev.where(F.col("timestamp").isNull()).count() == 0
