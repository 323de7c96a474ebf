"""Per-event context and attack chains against brute-force computations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from honeyflow.operators import context as C
from honeyflow.operators.chains import attack_chains
from honeyflow.functions.severity import SEVERITY_ORDER

SCHEMA = ("event_key string, timestamp timestamp, source_ip string, event_type string, "
          "severity string, destination_ip string, host string")
T0 = dt.datetime(2026, 1, 5, 22, 0, 0)


def make_events():
    rnd = random.Random(7)
    rows, k = [], 0
    for ip in ["1.1.1.1", "2.2.2.2", "3.3.3.3", None]:
        t = T0
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 7, 29, 30, 31, 60, 95]),
                              seconds=rnd.choice([0, 0, 59]))
            rows.append((f"e{k:04d}", t, ip, rnd.choice(["scan", "login", None, "Scan"]),
                         rnd.choice(["low", " HIGH", "medium", "bogus", None]),
                         rnd.choice(["10.0.0.1", "10.0.0.2", None]), rnd.choice(["h1", "h2", None])))
            k += 1
    return rows


def test_related_events_brute_force(spark):
    rows = make_events()
    got = {r["event_key"]: (r["related_count"], r["related_types"])
           for r in C.related_events(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, ts, ip, *_ in rows:
        if ip is None:
            want = (0, [])
        else:
            rel = [r for r in rows if r[2] == ip and ts - dt.timedelta(hours=1) <= r[1] < ts]
            want = (len(rel), sorted({r[3] for r in rel if r[3] is not None}))
        assert got[key] == want, key


def test_historical_patterns_brute_force(spark):
    rows = make_events()
    got = {r["event_key"]: (r["prior_event_count"], r["prior_active_days"], r["first_seen_date"])
           for r in C.historical_patterns(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, ts, ip, *_ in rows:
        prior = [r for r in rows if ip is not None and r[2] == ip and r[1].date() < ts.date()]
        days = {r[1].date() for r in prior}
        assert got[key] == (len(prior), len(days), min(days) if days else None), key


def brute_chains(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    for ip in {r[2] for r in rows if r[2] is not None}:
        evs = sorted((r for r in rows if r[2] == ip), key=lambda r: (r[1], r[0]))
        chain = []
        for r in evs:
            if chain and r[1] - chain[-1][1] >= gap:
                out[(ip, chain[0][1])] = chain
                chain = []
            chain.append(r)
        out[(ip, chain[0][1])] = chain
    return out


def test_attack_chains_brute_force(spark):
    rows = make_events()
    techniques = spark.createDataFrame([("scan", "T1"), ("scan", "T2"), ("login", "T3"), ("Scan", None)],
                                       "event_type string, technique_id string")
    got = {(r["source_ip"], r["timestamp"]): r for r in
           attack_chains(spark.createDataFrame(rows, SCHEMA), techniques).collect()}
    want = brute_chains(rows)
    assert set(got) == set(want)
    tmap = {"scan": ["T1", "T2"], "login": ["T3"]}
    for key, chain in want.items():
        r = got[key]
        assert r["attack_sequence"] == [e[3] for e in chain if e[3] is not None]
        assert r["techniques"] == sorted({t for e in chain for t in tmap.get(e[3], [])})
        assert r["affected_assets"] == sorted({e[5] for e in chain if e[5] is not None})
        ranks = [SEVERITY_ORDER.index(e[4].strip().lower()) for e in chain
                 if e[4] is not None and e[4].strip().lower() in SEVERITY_ORDER]
        assert r["severity"] == (SEVERITY_ORDER[max(ranks)] if ranks else None)
        assert r["duration_minutes"] == int((chain[-1][1] - chain[0][1]).total_seconds() // 60)
    assert len({r["chain_id"] for r in got.values()}) == len(got)
    assert any(k[1].date() != c[-1][1].date() for k, c in want.items()), "no chain crosses midnight"


def test_asof_snapshots_brute_force(spark):
    rows = make_events()
    rnd = random.Random(3)
    snaps, t = [], T0 - dt.timedelta(minutes=10)
    while t < rows[-1][1]:
        for h in ["h1", "h2"]:
            if rnd.random() < 0.8:
                snaps.append((h, t, float(rnd.randint(0, 100)), float(rnd.randint(0, 100)), 1.0, [0.0, 0.0, 0.0]))
        t += dt.timedelta(minutes=rnd.choice([1, 3, 6, 7]))
    snaps.append(("h1", snaps[0][1], 100.0, 0.0, 1.0, [0.0, 0.0, 0.0]))
    sdf = spark.createDataFrame(snaps, "host string, ts timestamp, cpu_percent double, memory_percent double, "
                                       "disk_percent double, load_average array<double>")
    ev = spark.createDataFrame(rows, SCHEMA).where(F.col("host").isNotNull())
    got = {r["event_key"]: (r["snapshot_ts"], r["cpu_percent"]) for r in C.attach_snapshots(ev, sdf).collect()}
    for key, ts, _, _, _, _, host in rows:
        if host is None:
            continue
        cands = [s for s in snaps if s[0] == host and ts - dt.timedelta(minutes=5) <= s[1] <= ts]
        if not cands:
            assert got[key] == (None, None), key
            continue
        best = max(cands, key=lambda s: (s[1], s[2], s[3]))
        assert got[key] == (best[1], best[2]), key
