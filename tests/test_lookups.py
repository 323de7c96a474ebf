"""Range lookups checked against a brute-force scan with the ipaddress module."""

from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F

from honeyflow.operators.enrich import (agent_reputation, enrich_geo, geo_table, lookup_reputation,
                                        reputation_table)

ADDRESSES = ["10.255.255.255", "192.168.0.0", "11.0.0.0", "172.16.0.1", "::1", "010.0.0.1", "",
             None, "10.0.7.9", "203.0.113.45", "203.0.113.40", "1.2.3.4", "192.168.3.14",
             "256.1.1.1", "10.20.5.5"]


def test_agent_reputation_cases(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    rep, cats, conf = agent_reputation(F.col("ip"))
    got = {r["ip"]: (r["rep"], r["conf"]) for r in df.select("ip", rep.alias("rep"), conf.alias("conf")).collect()}
    assert got["10.255.255.255"] == ("suspicious", 0.7)
    assert got["192.168.0.0"] == ("suspicious", 0.7)
    for a in ["11.0.0.0", "172.16.0.1", "::1", "010.0.0.1", "", None]:
        assert got[a] == ("unknown", 0.0)


CIDRS = [
    (1, "10.0.0.0/8", "suspicious", ["internal"], 0.7),
    (3, "203.0.113.0/24", "malicious", ["scanner"], 0.92),
    (3, "203.0.113.32/27", "malicious", ["botnet"], 0.97),
    (2, "10.0.7.0/24", "malicious", ["compromised"], 0.95),
    (11, "10.0.0.0/33", "malicious", ["typo"], 0.9),
    (12, "not-a-cidr", "malicious", ["junk"], 0.9),
    (13, "2001:db8::/32", "suspicious", ["ipv6"], 0.6),
    (14, " 192.168.3.0/24", "malicious", ["lateral"], 0.8),
    (15, "192.168.3.14/32", "malicious", None, None),
    (17, "0.0.0.0/0", "unknown", [], 0.0),
    (2, "10.20.0.9/16", "Suspicious", ["INTERNAL"], 0.7),
    (2, "10.20.0.0/16", "other", [], 0.1),
]


def brute_force_reputation(ip):
    try:
        addr = ipaddress.IPv4Address(ip)
    except (ipaddress.AddressValueError, ValueError, TypeError):
        return ("unknown", [], 0.0, None)
    best = None
    for prio, cidr, rep, cats, conf in CIDRS:
        if cidr != cidr.strip() or "/" not in cidr:
            continue
        base, _, plen = cidr.partition("/")
        try:
            ipaddress.IPv4Address(base)
            net = ipaddress.IPv4Network(cidr, strict=False)
        except ValueError:
            continue
        if not plen.isdigit() or int(plen) > 32 or addr not in net:
            continue
        key = (prio, -net.prefixlen, cidr)
        if best is None or key < best[0]:
            best = (key, (rep, cats, conf, cidr))
    return best[1] if best else ("unknown", [], 0.0, None)


def test_reputation_matches_brute_force(spark):
    cidrs = spark.createDataFrame(CIDRS, "priority int, cidr string, reputation string, "
                                         "categories array<string>, confidence double")
    ips = spark.createDataFrame([(a,) for a in ADDRESSES if a is not None], "source_ip string")
    got = {r["source_ip"]: (r["reputation"], r["categories"], r["confidence"], r["matched_cidr"])
           for r in lookup_reputation(ips, "source_ip", reputation_table(cidrs)).collect()}
    for ip in got:
        want = brute_force_reputation(ip)
        assert got[ip] == (want[0], want[1], want[2], want[3]), ip


def test_geo_lookup_overlaps_and_missing_coordinates(spark):
    blocks = spark.createDataFrame([
        (int(ipaddress.IPv4Address("1.2.0.0")), int(ipaddress.IPv4Address("1.2.255.255")), "A", "a", 1.0, 2.0),
        (int(ipaddress.IPv4Address("1.2.3.0")), int(ipaddress.IPv4Address("1.2.3.255")), "B", "b", None, 5.0),
        (int(ipaddress.IPv4Address("9.0.0.0")), int(ipaddress.IPv4Address("9.3.0.0")), "C", None, 3.0, 4.0),
    ], "ip_lo bigint, ip_hi bigint, country string, city string, latitude double, longitude double")
    events = spark.createDataFrame([(a,) for a in ["1.2.3.4", "1.2.4.4", "9.2.255.1", "8.8.8.8", "bad", None]],
                                   "source_ip string")
    got = {r["source_ip"]: r["geolocation"] for r in
           enrich_geo(events, "source_ip", geo_table(blocks)).collect()}
    assert len(got) == 6
    assert got["1.2.3.4"]["country"] == "B" and got["1.2.3.4"]["latitude"] == 0.0
    assert got["1.2.4.4"]["country"] == "A"
    assert got["9.2.255.1"]["country"] == "C" and got["9.2.255.1"]["city"] is None
    assert got["8.8.8.8"] is None and got["bad"] is None and got[None] is None
