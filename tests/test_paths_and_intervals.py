"""Moves between pages and stretches of log files, against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hitpath.operators import intervals, paths


@pytest.mark.parametrize("slice_seconds", [60, 1000, 10**9])
def test_moves_equal_a_walk_through_each_client(spark, slice_seconds):
    draw = random.Random(4)
    hits = [
        (draw.choice("aaaab"), draw.randrange(0, 20_000, 50), draw.choice(["x", "é", None]), "f", i, draw.choice(["", "/p", "/q"]))
        for i in range(400)
    ]
    moves, clients = Counter(), defaultdict(set)
    order = lambda h: (h[1], (h[2] or "").encode(), h[2] is not None, h[4])
    for ip in "ab":
        mine = sorted((h for h in hits if h[0] == ip), key=order)
        for one, two in zip(mine, mine[1:]):
            if two[1] - one[1] < 900:
                moves[one[5], two[5]] += 1
                clients[one[5], two[5]].add(ip)
    frame = spark.createDataFrame(hits, "ip string, epoch long, server string, file string, byte_offset long, template string")
    got = paths.template_moves(frame, 900, slice_seconds).collect()
    assert {(r.from_template, r.to_template): (r.moves, r.clients) for r in got} == {
        pair: (n, len(clients[pair])) for pair, n in moves.items()
    }
    assert paths.template_moves(frame.limit(0)).count() == 0


@pytest.mark.parametrize("range_bytes", [7, 100, 10**6])
def test_missing_bytes_equal_a_map_of_the_file(spark, range_bytes):
    draw = random.Random(6)
    lines = {(draw.choice(["f", "g"]), draw.randrange(0, 900, 3)): draw.randrange(1, 40) for _ in range(60)}
    frame = spark.createDataFrame(
        [("s", file, offset, size) for (file, offset), size in lines.items()],
        "server string, file string, byte_offset long, size long",
    )
    covered = intervals.with_gap_before(intervals.stretches(frame, range_bytes)).collect()
    for name in ("f", "g"):
        known = {at for (file, offset), size in lines.items() if file == name for at in range(offset, offset + size)}
        missing = {
            at for r in covered if r.file == name for at in range(r.start - r.missing, r.start)
        }
        assert missing == set(range(max(known))) - known
        assert sum(r.lines for r in covered if r.file == name) == sum(file == name for file, _ in lines)
