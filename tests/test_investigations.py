"""Networks, travel, late events, pseudonyms and bulk search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import math
import random

from honeyflow.operators.auth import accepted_logins, impossible_moves
from honeyflow.operators.enrich import place_table
from honeyflow.operators.networks import heavy_networks
from honeyflow.operators.normalize import JOURNAL_TAG, journal_lines_without_text
from honeyflow.operators.pseudonyms import hide_addresses, pseudonymizer
from honeyflow.operators.templates import message_templates
from honeyflow.operators.watermarks import late_events
from honeyflow.plans import archive

T0 = dt.datetime(2026, 1, 6, 12)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_networks_equal_a_walk_over_all_events(spark):
    dice = random.Random(2)
    pools = [lambda: "203.0.113.45", lambda: f"198.18.{dice.randrange(256)}.{dice.randrange(256)}",
             lambda: f"10.0.0.{dice.randrange(8)}", lambda: f"{dice.randrange(1, 224)}.{dice.randrange(256)}.1.1"]
    events = [(dice.choices(pools, [2, 3, 2, 3])[0](), at(i)) for i in range(3000)]
    odd = [(None, at(0)), ("01.2.3.4", at(0)), ("::1", at(0)), ("1.2.3.4 ", at(0))]
    want, left = [], list(events)
    for length in range(32, 7, -1):
        net = lambda e: ipaddress.ip_network(f"{e[0]}/{length}", strict=False)
        own = {}
        for e in left:
            own[net(e)] = own.get(net(e), 0) + 1
        found = {n for n, count in own.items() if 100 * count >= len(events)}
        for n in found:
            inside = [e for e in events if net(e) == n]
            want.append((str(n), own[n], len(inside), len({e[0] for e in inside}), min(e[1] for e in inside), max(e[1] for e in inside)))
        left = [e for e in left if net(e) not in found]
    schema = "source_ip string, timestamp timestamp"
    got = heavy_networks(spark.createDataFrame(events + odd, schema))
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)
    assert heavy_networks(spark.createDataFrame(odd, schema)).count() == 0


def test_late_events_equal_a_replay(spark):
    dice = random.Random(3)
    events = [(dice.choice("abc"), at(900 * i + dice.choice([0, -300, -3000, -90_000, 7000])), at(900 * (i // 2 * 2)) + dt.timedelta(microseconds=i % 3))
              for i in range(400)]
    delays, end = [0, 10, 1440], lambda t: t - dt.timedelta(minutes=t.minute % 5, seconds=t.second) + dt.timedelta(minutes=5)
    want = []
    for kind in "abc":
        for delay in delays:
            mine = [e for e in events if e[0] == kind]
            lost = [e for e in mine if (before := [o[1] for o in events if o[2] < e[2]])
                    and end(e[1]) <= max(before) - dt.timedelta(minutes=delay)]
            want.append((kind, delay, len(mine), len(lost), len({end(e[1]) for e in lost})))
    df = spark.createDataFrame(events, "source_type string, timestamp timestamp, ingest_time timestamp")
    assert sorted(map(tuple, late_events(df, delays).collect())) == want and 0 < want[1][3] < want[0][3]


def test_logins_from_whole_messages(spark):
    def record(offset, message, read=0, journal=False):
        told = {"_SYSTEMD_UNIT": "ssh.service", "MESSAGE": message} if journal else {"host": "h", "message": message}
        return "archive", "system.auth", "/a", offset, at(read), at(offset), told

    rows = [record(0, "Accepted publickey for a from b from 1.1.1.1 port 22 ssh2: RSA SHA256:x"),
            record(1, "Accepted password for  from 1.1.1.1 port 22 ssh2", journal=True),
            record(2, "Accepted password for a from 1.1.1.1 port 22 ssh2 again"), record(3, "Failed password for a from 1.1.1.1 port 22 ssh2"),
            record(4, "Accepted password for late from 1.1.1.1 port 22 ssh2", read=9), record(4, "other text", read=5)]
    records = spark.createDataFrame(rows, "destination string, tag string, file_path string, byte_offset bigint,"
                                    "ingest_time timestamp, event_time timestamp, record map<string,string>")
    assert sorted(map(tuple, accepted_logins(records).collect())) == [
        ("/a", 0, at(0), "a from b", "1.1.1.1"), ("/a", 1, at(1), "", "1.1.1.1")]


def test_moves_equal_a_walk_over_each_users_logins(spark):
    dice = random.Random(5)
    places = {"1.0.0.1": (52.5, 13.4), "1.0.1.1": (48.1, 11.6), "1.0.2.1": (40.7, -74.0), "1.0.3.1": (-33.9, 151.2)}
    first = lambda ip: int(ipaddress.ip_address(ip)) - 1
    blocks = [(first(ip), first(ip) + 255, *place) for ip, place in places.items()]
    blocks += [(first("1.0.0.1"), first("1.0.0.1") + 9, None, 1.0), (first("1.0.0.1"), first("1.0.3.1") + 255, 0.0, 0.0)]
    logins = [("/a", i, at(7200 * dice.randrange(100)), dice.choice(["root", ""]), dice.choice([*places, "9.9.9.9", "x"])) for i in range(200)]

    def km(a, b):
        (p, l), (q, m) = [tuple(map(math.radians, places[x])) for x in (a, b)]
        return 6371 * math.acos(min(1.0, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(l - m)))

    want = {}
    for user in ("root", ""):
        mine = sorted((e[2], e[0], e[1], e[4]) for e in logins if e[3] == user and e[4] in places)
        for a, b in zip(mine, mine[1:]):
            if km(a[3], b[3]) > 1e-3 + 1000 * (b[0] - a[0]).total_seconds() / 3600:
                want[b[2]] = ("/a", user, b[0], b[3], a[0], a[3], round(km(a[3], b[3]), 2))
    geo = spark.createDataFrame(blocks, "ip_lo bigint, ip_hi bigint, latitude double, longitude double")
    df = spark.createDataFrame(logins, "file_path string, byte_offset bigint, time timestamp, username string, source_ip string")
    got = impossible_moves(df, place_table(geo)).collect()
    assert want and {r[1]: (r[0], *r[2:7], round(r[7], 2)) for r in got} == want and len(got) == len(want)


def test_pseudonyms_keep_common_prefixes(spark):
    dice = random.Random(6)
    hidden, other = pseudonymizer(b"one"), pseudonymizer(b"two")
    number = lambda ip: int(ipaddress.ip_address(ip))
    for _ in range(2000):
        a = dice.getrandbits(32)
        b = a ^ dice.getrandbits(32) >> dice.randrange(33)
        x, y = (number(hidden(str(ipaddress.ip_address(v)))) for v in (a, b))
        assert (a ^ b).bit_length() == (x ^ y).bit_length()
    assert hidden("1.2.3.4") != other("1.2.3.4")

    rows = [("1.2.3.4", "fe80::1", "from 1.2.3.4, fe80::1:2 fe80::1; 01.2.3.4 1.2.3.256 1.2.3.4.5 v11.2.3.4"),
            ("fe80::1", "fe80::1:2", "fe80::1:2 and fe80::1"), (None, None, None), (None, "4.3.2.1", "")]
    df = spark.createDataFrame(rows, "source_ip string, destination_ip string, raw_log string")
    p = hidden("1.2.3.4")
    assert sorted(map(tuple, hide_addresses(df, b"one", ["source_ip", "destination_ip"], "raw_log").collect()), key=str) == sorted([
        (p, "::", f"from {p}, :::2 ::; 01.2.3.4 1.2.3.256 {p}.5 v{hidden('11.2.3.4')}"),
        ("::", "::", ":: and ::"), (None, None, None), (None, hidden("4.3.2.1"), "")], key=str)


def test_bulk_search_equals_a_scan_of_the_archive(spark, small):
    got = archive.archive_search(spark, small, size=3).collect()
    events = {r["event_key"]: r for r in archive.canonical_security_events(spark, small).collect()}
    stored = {f"{r['topic']}:{r['partition']}:{r['offset']}": r for r in archive.topic_archiver(spark, small).collect()}
    assert events.keys() == stored.keys()
    want = set()
    for address in {r["value"] for r in archive.siem_indicators(spark, small).collect()} - {None}:
        for family in ("honeypot", "firewall", "siem"):
            hits = [e for k, e in events.items() if k.startswith(family + "-") and address in (e["source_ip"], e["destination_ip"])]
            place = lambda e: (-e["timestamp"].timestamp(), stored[e["event_key"]]["topic"], stored[e["event_key"]]["partition"], stored[e["event_key"]]["offset"])
            for rank, e in enumerate(sorted(hits, key=place)[:3], 1):
                found = stored[e["event_key"]]
                want.add((address, f"{family}-*", rank, len(hits), found["index_name"], e["event_key"], e["timestamp"], found["document"]))
    assert {(*r[:5], f"{r['topic']}:{r['partition']}:{r['offset']}", r["timestamp"], r["document"]) for r in got} == want
    assert len(got) == len(want) > 0 and all(json.loads(r["document"]) for r in got)


def test_shared_logs_hold_no_address_of_the_originals(spark, small):
    shared = {tuple(r[:3]): r for r in archive.shared_honeypot_logs(spark, small).collect()}
    again = {tuple(r[:3]): r for r in archive.shared_honeypot_logs(spark, small).collect()}
    hidden = pseudonymizer(archive.sharing_key(spark))
    originals = archive.conform_honeypot_docs(spark, small).collect()
    assert shared == again and len(shared) == len(originals) > 0
    for r in originals:
        mine = shared[r["topic"], r["partition"], r["offset"]]
        if r["source_ip"] and ":" not in r["source_ip"]:
            assert mine["source_ip"] == hidden(r["source_ip"])
        assert (mine["severity"], mine["timestamp"]) == (r["severity"], r["timestamp"])


def test_templates_are_learned_from_the_records(spark):
    dice = random.Random(7)
    names = [a + b for a in "abcdefg" for b in "hijklm"] + ["root"] * 30 + ["user"] * 5
    forms = [lambda: f"Failed login for {dice.choice(names)} from 10.0.{dice.randrange(99)}.7 port {dice.randrange(9999)}",
             lambda: f"session  opened by {dice.choice(['cron', 'sshd'])}", lambda: f" closed user {dice.choice(names)} 10.0.0.{dice.randrange(99)} now"]
    messages = [dice.choice(forms)() for _ in range(3000)] + ["", " \t", "one odd message that nobody knows"]
    df = spark.createDataFrame([(m, at(i)) for i, m in enumerate(messages)], "message string, time timestamp")
    got = message_templates(df).collect()
    assert {r["template"] for r in got} == {"Failed login for <*> from <*> port <*>", "session opened by cron", "session opened by sshd",
                                           "closed user <*> <*> now", "", " ".join(["<*>"] * 6)}
    for r in got:
        mine = [o["time"] for o in got if o["template"] == r["template"]] if r["time"] < at(20) else None
        assert all(t in ("<*>", w) for t, w in zip(r["template"].split(), r["message"].split(), strict=True))
        assert mine is None or (r["template_count"], r["first_seen"]) == (len(mine), min(mine))
    assert len(got) == len(messages) and message_templates(df.limit(0)).count() == 0


def test_journal_messages_that_are_no_text(spark):
    lines = [("host.journal", '{"MESSAGE": "[1,2]"}'), ("host.journal", '{"MESSAGE": [1,2]}'), ("host.journal", '{"MESSAGE": 7}'),
             ("host.journal", '{"OTHER": 7}'), ("other", '{"MESSAGE": 7}'), ("host.journal", "no json")]
    df = spark.createDataFrame([(JOURNAL_TAG if tag == "host.journal" else tag, "/j", i, at(0), line.encode()) for i, (tag, line) in enumerate(lines)],
                               "tag string, file_path string, byte_offset bigint, ingest_time timestamp, line binary")
    assert {r["byte_offset"] for r in journal_lines_without_text(df).collect()} == {1, 2}
