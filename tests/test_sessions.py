"""Visits by the corrected and the legacy rule, against hand cases and a brute-force loop."""

from __future__ import annotations

import random

import pytest

from hitpath.operators.sessions import session_stats, sessionize, sessionize_compat

CASES = [
    ([0], (1, 0, 0.0), (1, 0, 0.0)),
    ([0, 899], (1, 899, 449.5), (1, 899, 449.5)),
    ([0, 900], (1, 0, 0.0), (2, 0, 0.0)),
    ([0, 0, 9], (1, 9, 3.0), (1, 9, 3.0)),
    ([0, 5, 2000], (1, 5, 2.0), (2, 5, 2.5)),
    ([0, 5, 2000, 2010, 2015], (2, 10, 4.5), (2, 20, 7.5)),
    ([0, 1000, 2000, 3000], (2, 0, 0.0), (4, 0, 0.0)),
    ([0, 1000, 2000, 2007], (2, 7, 3.5), (3, 7, 3.5)),
    ([0, 1000, 1000], (2, 0, 0.0), (2, 0, 0.0)),
]


def _hits(spark, per_ip):
    rows = [(ip, e) for ip, epochs in per_ip.items() for e in epochs]
    return spark.createDataFrame(rows, "ip string, epoch bigint")


def _stats(df):
    return {r["ip"]: (r["session_count"], r["session_seconds"], round(r["session_pace_sum"], 9))
            for r in session_stats(df).collect()}


def test_hand_cases(spark):
    per_ip = {f"c{i}": epochs for i, (epochs, _, _) in enumerate(CASES)}
    hits = _hits(spark, per_ip)
    compat = _stats(sessionize_compat(hits))
    default = _stats(sessionize(hits))
    for i, (_, want_compat, want_default) in enumerate(CASES):
        assert compat[f"c{i}"] == want_compat, CASES[i]
        assert default[f"c{i}"] == want_default, CASES[i]


def brute_compat(epochs, gap=900):
    """The legacy loop: a hit after a long gap closes the visit and is discarded."""
    sessions, cur = [], []
    for e in sorted(epochs):
        if not cur:
            cur = [e]
        elif e - cur[-1] < gap:
            cur.append(e)
        else:
            sessions.append((cur, False))
            cur = []
    if cur:
        sessions.append((cur, True))
    return [(min(s), max(s), len(s), is_open) for s, is_open in sessions]


def brute_default(epochs, gap=900):
    sessions = []
    for e in sorted(epochs):
        if sessions and e - sessions[-1][-1] < gap:
            sessions[-1].append(e)
        else:
            sessions.append([e])
    return [(min(s), max(s), len(s)) for s in sessions]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    per_ip = {}
    for i in range(60):
        n = rnd.randint(1, 25)
        t, epochs = 0, []
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 5, 899, 900, 901, 1000, 3000])
            epochs.append(t)
        rnd.shuffle(epochs)
        per_ip[f"ip{i}"] = epochs
    hits = _hits(spark, per_ip)
    got_c = {}
    for r in sessionize_compat(hits).collect():
        got_c.setdefault(r["ip"], []).append((r["session_id"], r["start_epoch"], r["end_epoch"], r["hits"], r["open"]))
    got_d = {}
    for r in sessionize(hits).collect():
        got_d.setdefault(r["ip"], []).append((r["session_id"], r["start_epoch"], r["end_epoch"], r["hits"]))
    for ip, epochs in per_ip.items():
        want_c = [(i, *s) for i, s in enumerate(brute_compat(epochs))]
        want_d = [(i, *s) for i, s in enumerate(brute_default(epochs))]
        assert sorted(got_c.get(ip, [])) == want_c, (ip, sorted(epochs))
        assert sorted(got_d[ip]) == want_d, (ip, sorted(epochs))


def test_hot_client_window_holds_one_row_per_second(spark):
    from hitpath.operators.sessions import hits_per_second

    # made-up traffic: one gateway sends a third of all hits, within 300 distinct seconds
    rnd = random.Random(7)
    hot = [rnd.choice(range(0, 30000, 100)) for _ in range(6000)]
    rows = [("gw", e) for e in hot]
    for i in range(300):
        rows += [(f"c{i}", e) for e in sorted(rnd.sample(range(0, 30000), 40))]
    hits = spark.createDataFrame(rows, "ip string, epoch bigint")
    per_second = hits_per_second(hits).where("ip = 'gw'")
    assert per_second.count() == len(set(hot))
    assert per_second.agg({"n": "sum"}).first()[0] == len(hot)
    got = sorted((r["start_epoch"], r["end_epoch"], r["hits"])
                 for r in sessionize(hits).where("ip = 'gw'").collect())
    assert got == brute_default(hot)
