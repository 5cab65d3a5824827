"""Merging late and out-of-order hits into kept visits gives the batch visits."""

from __future__ import annotations

import random
from collections import Counter

from hitpath.operators.sessions import merge_visits
from hitpath.streaming.revisions import Revisions

VISIT = "ip string, start_epoch long, end_epoch long, hits long"


def batch_visits(epochs, gap=900):
    out = []
    for e in sorted(epochs):
        if out and e - out[-1][1] < gap:
            out[-1][1] = e
            out[-1][2] += 1
        else:
            out.append([e, e, 1])
    return [tuple(v) for v in out]


def test_any_arrival_order_gives_the_same_visits(spark):
    rnd = random.Random(11)
    clients = {str(ip): [rnd.choice(range(0, 20000, 150)) for _ in range(rnd.randint(1, 40))] for ip in range(60)}
    kept = spark.createDataFrame([], VISIT)
    for part in range(4):
        seconds = [(ip, e, e, n) for ip, epochs in clients.items() for e, n in Counter(epochs[part::4]).items()]
        kept = merge_visits(kept.union(spark.createDataFrame(seconds, VISIT))).drop("session_id")
        kept = spark.createDataFrame(kept.collect(), VISIT)
    got = {ip: [] for ip in clients}
    for row in sorted(kept.collect()):
        got[row.ip].append(tuple(row)[1:])
    assert got == {ip: batch_visits(epochs) for ip, epochs in clients.items()}


def test_late_hit_merges_two_visits(spark):
    rows = [("a", 0, 0, 1), ("a", 1000, 1000, 1), ("b", 0, 0, 1)]
    assert merge_visits(spark.createDataFrame(rows, VISIT)).count() == 3
    late = merge_visits(spark.createDataFrame([*rows, ("a", 500, 500, 2)], VISIT)).collect()
    assert sorted(tuple(r) for r in late) == [("a", 0, 0, 1000, 4), ("b", 0, 0, 0, 1)]


def test_revised_rows_stay_right_and_files_do_not_grow(spark, tmp_path):
    table = Revisions(str(tmp_path / "counts"), ("key",), "key string, n long", every=3)
    rnd, want, files = random.Random(2), Counter(), []
    assert table.current(spark).count() == 0
    for batch_id in range(14):
        sums = Counter(rnd.choice("abcdef") for _ in range(rnd.choice([0, 1, 5])))
        for _ in range(1 + batch_id % 2):  # every second batch is repeated, as after a failure
            table.add(spark.createDataFrame(list(sums.items()), "key string, n long").coalesce(1), batch_id)
        want.update(sums)
        assert dict(map(tuple, table.current(spark).collect())) == dict(want)
        files.append(sum(1 for _ in (tmp_path / "counts").rglob("slot=*")))
    assert files[-1] == files[-3] == 8
