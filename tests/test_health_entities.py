"""Host health, graph uniqueness and subnet placement."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

from honeyflow.operators.context import subnet_placement
from honeyflow.operators.agent import snapshot_inputs
from honeyflow.operators.documents import HEALTH_TOPIC, decode_messages
from honeyflow.operators.entities import entity_links, graph_additions, uniqueness_violations, with_vertices

T0 = dt.datetime(2026, 1, 6, 12, 0, 0)


def test_uniqueness_violations(spark):
    v = spark.createDataFrame([
        (1, "IP", {"address": "1.1.1.1"}), (2, "IP", {"address": "1.1.1.1"}),
        (3, "IP", {}), (4, "IP", {}), (5, "IP", {"address": "1.1.1.1 "}),
        (6, "Asset", {"asset_id": "a"}), (7, "Asset", {"asset_id": "A"}),
    ], "vertex_id bigint, label string, props map<string,string>")
    got = [tuple(r) for r in uniqueness_violations(v).collect()]
    assert got == [("IP", "address", "1.1.1.1", 2, [1, 2])]


def test_demo_topology_placement(spark):
    v = spark.createDataFrame([
        (1, "Subnet", {"name": "DMZ", "cidr": "192.168.1.0/24"}),
        (2, "Subnet", {"name": "Internal", "cidr": "10.0.0.0/8"}),
        (3, "Firewall", {"name": "PaloAlto-Main"}),
        (4, "Honeypot", {"name": "Cowrie-01"}),
        (5, "Subnet", {"name": "Wide", "cidr": "10.0.0.0/8"}),
    ], "vertex_id bigint, label string, props map<string,string>")
    e = spark.createDataFrame([(1, 3, "PROTECTED_BY"), (2, 3, "PROTECTED_BY"), (4, 1, "DEPLOYED_IN"),
                               (4, 2, "deployed_in"), (2, 99, "PROTECTED_BY")],
                              "src_id bigint, dst_id bigint, type string")
    a = spark.createDataFrame([("192.168.1.100",), ("10.0.0.5",), ("8.8.8.8",)], "address string")
    got = {r["address"]: r for r in subnet_placement(a, v, e).collect()}
    assert (got["192.168.1.100"]["subnet_name"], got["192.168.1.100"]["firewalls"],
            got["192.168.1.100"]["honeypots"]) == ("DMZ", ["PaloAlto-Main"], ["Cowrie-01"])
    assert (got["10.0.0.5"]["subnet_id"], got["10.0.0.5"]["firewalls"], got["10.0.0.5"]["honeypots"]) == \
        (2, ["PaloAlto-Main"], [])
    assert got["8.8.8.8"]["subnet_id"] is None and got["8.8.8.8"]["firewalls"] == []


def test_events_fill_the_graph_once(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    events = spark.createDataFrame(
        [("1.1.1.1", "2.2.2.2", "web", "root", "scan", day(1)), ("1.1.1.1", "2.2.2.2", None, "", "probe", day(2)),
         ("2.2.2.2", None, None, None, "quiet", day(3)), (None, "9.9.9.9", "web", "root", "scan", day(4))],
        "source_ip string, destination_ip string, host string, username string, event_type string, timestamp timestamp")
    techniques = spark.createDataFrame([("scan", "T1"), ("probe", "T1"), ("probe", "T1"), ("probe", "T2"), ("quiet", None)],
                                       "event_type string, technique_id string")
    vertices = spark.createDataFrame([(7, "IP", {"address": "1.1.1.1"}), (5, "IP", {"address": "1.1.1.1"}), (6, "Asset", {"hostname": "WEB"})],
                                     "vertex_id bigint, label string, props map<string,string>")
    edges = spark.createDataFrame([(5, 40, "PROTECTED_BY")], "src_id bigint, dst_id bigint, type string")
    links = with_vertices(entity_links(events, techniques), vertices)
    got = {(r.source_ip, r.target_label, r.target_key): (r.source_vertex, r.target_vertex, r.event_count, r.first_seen, r.last_seen)
           for r in links.collect()}
    assert got == {("1.1.1.1", "IP", "2.2.2.2"): (5, None, 2, day(1), day(2)), ("1.1.1.1", "Asset", "web"): (5, None, 1, day(1), day(1)),
                   ("1.1.1.1", "User", "root"): (5, None, 1, day(1), day(1)), ("1.1.1.1", "User", ""): (5, None, 1, day(2), day(2)),
                   ("1.1.1.1", "Attack", "T1"): (5, None, 2, day(1), day(2)), ("1.1.1.1", "Attack", "T2"): (5, None, 1, day(2), day(2))}
    new_vertices, new_edges = graph_additions(links, vertices, edges)
    ids = [r.vertex_id for r in new_vertices.collect()]
    assert len(ids) == len(set(ids)) == 6 and min(ids) > 40 and new_edges.count() == 6
    vertices, edges = vertices.union(new_vertices), edges.union(new_edges)
    again = graph_additions(with_vertices(entity_links(events, techniques), vertices), vertices, edges)
    assert [rows.count() for rows in again] == [0, 0]
