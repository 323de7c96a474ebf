"""Property tests: random lookup tables and splits, checked against direct computation."""

from __future__ import annotations

import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from honeyflow.operators.enrich import enrich_geo, geo_table, lookup_reputation, reputation_table

octet = st.integers(0, 255)
address = st.tuples(octet, octet, octet, octet).map(lambda t: ".".join(map(str, t)))
# Addresses cluster in a few /8s so random rules overlap them often.
near = st.tuples(st.sampled_from([10, 192, 203]), st.integers(0, 3), octet, octet) \
    .map(lambda t: ".".join(map(str, t)))
rule = st.tuples(st.integers(1, 5), near, st.integers(0, 32))


def winner(ip, rules):
    best = None
    for i, (prio, base, plen) in enumerate(rules):
        net = ipaddress.IPv4Network(f"{base}/{plen}", strict=False)
        if ipaddress.IPv4Address(ip) in net:
            key = (prio, -plen, f"{base}/{plen}")
            if best is None or key < best[0]:
                best = (key, f"r{i}")
    return best[1] if best else "unknown"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rules=st.lists(rule, min_size=1, max_size=12, unique_by=lambda r: (r[1], r[2])),
       ips=st.lists(st.one_of(near, address), min_size=1, max_size=40, unique=True))
def test_reputation_winner_property(spark, rules, ips):
    cidrs = spark.createDataFrame(
        [(p, f"{b}/{n}", f"r{i}", [], 0.5) for i, (p, b, n) in enumerate(rules)],
        "priority int, cidr string, reputation string, categories array<string>, confidence double")
    got = lookup_reputation(spark.createDataFrame([(a,) for a in ips], "source_ip string"),
                            "source_ip", reputation_table(cidrs)).collect()
    assert len(got) == len(ips)
    assert {r["source_ip"]: r["reputation"] for r in got} == {a: winner(a, rules) for a in ips}


block = st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 2**18))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(blocks=st.lists(block, min_size=1, max_size=10, unique=True),
       ips=st.lists(address, min_size=1, max_size=40))
def test_geo_lookup_keeps_rows_and_finds_a_containing_block(spark, blocks, ips):
    rows = [(lo, min(lo + width, 2**32 - 1), f"c{i}", None, 1.0, 2.0) for i, (lo, width) in enumerate(blocks)]
    table = spark.createDataFrame(rows, "ip_lo bigint, ip_hi bigint, country string, city string, "
                                        "latitude double, longitude double")
    events = spark.createDataFrame([(a,) for a in ips], "source_ip string")
    got = enrich_geo(events, "source_ip", geo_table(table)).collect()
    assert len(got) == len(ips)
    for r in got:
        n = int(ipaddress.IPv4Address(r["source_ip"]))
        containing = {f"c{i}" for i, (lo, hi, *_) in enumerate(rows) if lo <= n <= hi}
        if containing:
            assert r["geolocation"]["country"] in containing
        else:
            assert r["geolocation"] is None
