"""A hot address carrying a third of the rows: results equal a brute-force computation."""

import datetime as dt
import random
from collections import defaultdict

from botsieve import profile_ips
from botsieve.operators.registry import latest_verdicts
from botsieve.schemas import REGISTRY_SCHEMA
from tests.helpers import interactions

HOT = "172.20.14.3"


def skewed_rows(n=6000, seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        ip = HOT if i % 3 == 0 else rng.choice([None, "10.0.0.1", "10.0.0.2", " 10.0.0.2", "::1", "10.0.0.9, 10.0.0.1"])
        t = None if rng.random() < 0.01 else base + dt.timedelta(seconds=rng.randrange(7 * 86400))
        cat = None if rng.random() < 0.02 else rng.randrange(1000, 1300)
        kind = rng.choice(["click", "view", "view", "CLICK", " view", "purchase", None])
        rows.append((t, cat, ip, kind))
    return rows


def brute_force_profiles(rows):
    groups = defaultdict(list)
    for t, cat, ip, kind in rows:
        if t is not None:
            groups[ip].append((cat, kind))
    out = {}
    for ip, evs in groups.items():
        clicks = sum(k == "click" for _, k in evs)
        views = sum(k == "view" for _, k in evs)
        ratio = 0.0 if views == 0 else (clicks * 100 // views) / 100
        out[ip] = (len(evs), len({c for c, _ in evs}), ratio)
    return out


def test_hot_address_profiles_are_exact(spark):
    rows = skewed_rows()
    df = interactions(spark, rows).repartition(7)
    got = {r["ip"]: (r["request_count"], r["category_count"], r["click_view_ratio"]) for r in profile_ips(df).collect()}
    assert got == brute_force_profiles(rows)
    assert got[HOT][0] >= 1900


def test_hot_address_latest_row(spark):
    rng = random.Random(3)
    rows = [(HOT if i % 3 else f"10.1.0.{i % 17}", rng.random() < 0.5, rng.random() < 0.5, rng.random() < 0.5,
             rng.randrange(50), round(rng.random() * 5, 2), rng.randrange(2000), rng.randrange(40)) for i in range(3000)]
    got = {r["ip"]: tuple(r) for r in latest_verdicts(spark.createDataFrame(rows, REGISTRY_SCHEMA).repartition(6)).collect()}
    for ip in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == ip]
        best = max(mine, key=lambda r: (r[4], r[6], r[7], r[5], r[1], r[2], r[3]))
        assert got[ip] == best


def test_hot_address_sessions_match_brute_force(spark):
    from botsieve.operators.sessions import session_profiles

    rows = skewed_rows(3000, seed=11)
    got = sorted(
        (r["ip"] or "", r["session_start"], r["session_end"], r["request_count"], r["category_count"])
        for r in session_profiles(interactions(spark, rows).repartition(4), gap_seconds=4 * 3600).collect()
    )
    by_ip = defaultdict(list)
    for t, cat, ip, _ in rows:
        if t is not None:
            by_ip[ip].append((t, cat))
    expected = []
    for ip, evs in by_ip.items():
        evs.sort(key=lambda e: e[0])
        current = [evs[0]]
        for prev, ev in zip(evs, evs[1:]):
            if (ev[0] - prev[0]).total_seconds() >= 4 * 3600:
                expected.append((ip or "", current[0][0], current[-1][0], len(current), len({c for _, c in current})))
                current = []
            current.append(ev)
        expected.append((ip or "", current[0][0], current[-1][0], len(current), len({c for _, c in current})))
    assert got == sorted(expected)
