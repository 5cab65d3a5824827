"""Operators that compare rows with one another, against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitpath.llm import near_duplicates, vector_search, web_archive
from hitpath.llm.components import connected_components


def groups_by_brute_force(pairs, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def near_copies(draw: random.Random) -> list[tuple[int, str | None]]:
    """Made-up texts: families whose members differ in a few words, and loners."""
    texts: list[str | None] = [None, "", " \n ", "one two", "ONE  two", "one"]
    for _ in range(12):
        base = [str(draw.randrange(5000)) for _ in range(draw.choice([30, 80, 200]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = str(draw.randrange(5000))
            texts.append(" ".join(copy))
    ids = draw.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("block", [1024, 3])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = near_copies(random.Random(8))

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: grams(t) for i, t in rows}
    linked = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = groups_by_brute_force(linked, sets)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("component_id", F.lit("x"))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in found.items())


def test_every_pair_of_a_large_loose_family_is_found(spark):
    """2,400 variants of one made-up text, too different to be linked but for one near copy of each."""
    draw = random.Random(12)
    base = [str(draw.randrange(10**6)) for _ in range(150)]

    def changed(words: list[str], times: int) -> list[str]:
        words = list(words)
        for at in draw.sample(range(len(words)), times):
            words[at] = str(draw.randrange(10**6))
        return words

    rows = []
    for pair in range(1200):
        variant = changed(base, 12)
        rows += [(2 * pair, " ".join(variant)), (2 * pair + 1, " ".join(changed(variant, 2)))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=4)
    component = {r.doc_id: r.component_id for r in found.collect()}
    assert all(component[2 * pair] == component[2 * pair + 1] for pair in range(1200))
    assert len(set(component.values())) > 1000


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (2, text), (3, "alone here"), (3, "alone here"), (None, text), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit(0))
    stay = near_duplicates.one_of_each_group(docs)
    assert stay.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in stay.collect()) == [0, 1, 3, 4, 5]
    assert near_duplicates.one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(300, i) for i in range(301, 400)]
    links += [(draw.randrange(400, 900), draw.randrange(400, 900)) for _ in range(250)]
    real = [(a, b) for a, b in links if a != b]
    want = groups_by_brute_force(real, {n for link in real for n in link})
    rows = spark.createDataFrame([*links, (7, 7), (None, 3), (0, 1)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(rows).collect()} == want


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 70)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-9, 9, 5).tolist() for i in range(300)} | {i: [1, 2, 3, 4, 5] for i in range(300, 420)}
    rows = [*vectors.items(), (0, vectors[0]), (900, None), (901, [1, None, 2, 3, 4]), (None, [1] * 5), (910, [1, 2]), (911, [3, 4])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumn("score", F.lit("x"))
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0)
    want = {(910, 1, 911, 11)}
    for q in range(0, 420, 10):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.nearest_vectors(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_archives_hold_each_payload_once(spark, tmp_path):
    page = "<p>héllo</p>" * 20
    rows = [(3, "u", page), (1, "http://a/\r\nX: y", page), (2, None, "short"), (4, "u", "short"), (5, "u", None)]
    rows += [(i, f"http://a/{i}", f"<html>{i} {page}</html>") for i in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit(0))
    archives = web_archive.archive_pages(pages, str(tmp_path / "out"))
    found = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert len(found) == len(rows) == archives.agg(F.sum("records")).first()[0]
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id == 3 else ("response", None))


def test_no_pages_make_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    archives = web_archive.archive_pages(none, str(tmp_path / "none"))
    assert archives.count() == web_archive.read_archives(archives).count() == 0


def test_a_damaged_payload_is_noticed(tmp_path):
    record = web_archive.record_bytes(1, "u", b"what was said", "0" * 64, None, "2025-01-01T00:00:00Z")
    (path, count), = web_archive.write_archives(iter([record]), str(tmp_path))
    with open(path, "rb") as file, pytest.raises(ValueError, match="damaged"):
        list(web_archive.read_records(file))
    assert count == 1
