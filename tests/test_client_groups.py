"""Behaviour groups keep their laws on the test tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hitpath.plans import behaviour, client_groups, vectors
from table_checks import tables


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("scored") / "run")
    return out, client_groups.score_current_clients(spark, tables("sf0.001"), out).collect()


def test_current_clients_are_placed_by_the_learned_model(spark, scored):
    out, rows = scored
    earlier = np.array([r.vector for r in vectors.load_feature_lines(spark, tables("sf0.001")).collect()])
    mean, deviation = earlier.mean(axis=0), earlier.std(axis=0)
    stats = sorted(spark.read.parquet(os.path.join(out, "model", "stats")).collect())
    assert np.allclose([r.total / r.n for r in stats], mean) and np.allclose([r.stddev for r in stats], deviation)
    centres = {r.cluster: np.array(r.center) for r in spark.read.parquet(os.path.join(out, "model", "centres")).collect()}
    current = {r.ip: np.array(r.vector) for r in behaviour.vectorize_with_known_templates(spark, tables("sf0.001")).collect()}
    assert {r.ip for r in rows} == set(current) and len(rows) == len(current)
    for row in rows:
        scaled = np.divide(abs(current[row.ip] - mean), deviation, out=np.zeros(len(mean)), where=deviation > 1e-12)
        distances = {c: np.linalg.norm(scaled - centre) for c, centre in centres.items()}
        assert row.distance == pytest.approx(min(distances.values())) == pytest.approx(distances[row.cluster])


def test_other_clients_move_no_centre(spark, scored):
    out, rows = scored
    some = spark.createDataFrame([(r.ip, [1.0] * 56) for r in rows[:2]], "ip string, vector array<double>")
    placed = client_groups.place_in_groups(some, os.path.join(out, "model")).collect()
    assert len(placed) == 2 and placed[0].cluster == placed[1].cluster and placed[0].distance == placed[1].distance


def test_more_centres_cost_no_more_than_the_mean(spark):
    rows = {r.k: r for r in client_groups.choose_cluster_count(spark, tables("sf0.001"), (1, 3, 12)).collect()}
    scaled = np.array([r.vector for r in vectors.scaled_feature_vectors(spark, tables("sf0.001")).collect()])
    assert list(rows) == [1, 3, 12]
    assert (rows[1].clusters, rows[1].largest) == (1, len(scaled))
    assert rows[1].cost == pytest.approx(((scaled - scaled.mean(axis=0)) ** 2).sum())
    for k, row in rows.items():
        assert row.clusters <= k and row.largest * row.clusters >= len(scaled) and row.cost <= rows[1].cost * (1 + 1e-9)


def test_shares_add_up(spark):
    rows = client_groups.client_type_share(spark, tables("sf0.001")).collect()
    hits = behaviour.project_hits(spark, tables("sf0.001"))
    assert 0 < len(rows) <= 35
    assert sum(r.clients for r in rows) == hits.select("ip").distinct().count()
    assert sum(r.requests for r in rows) == hits.count()
    assert sum(r.client_share for r in rows) == pytest.approx(1) == pytest.approx(sum(r.request_share for r in rows))


def test_dominant_templates(spark):
    # Three made-up clients: two of a cluster that share most templates, one alone.
    fixed = [5.0] + [0.0] * 13
    raw = [("a", fixed + [1.0, 2.0, 2.0, 0.0]), ("b", fixed + [3.0, 1.0, 1.0, 0.0]), ("c", fixed + [0.0, 0.0, 0.0, 5.0])]
    raw = spark.createDataFrame(raw, "ip string, vector array<double>")
    assigned = spark.createDataFrame([("a", 0), ("b", 0), ("c", 7)], "ip string, cluster int")
    vocabulary = spark.createDataFrame([("", 0), ("/z", 1), ("/b", 2), ("/c", 3)], "template string, template_id int")
    rows = client_groups.describe_groups(assigned, raw, vocabulary, 2).orderBy("cluster").collect()
    assert [(r.cluster, r.clients, r.requests, r.top_templates) for r in rows] == [(0, 2, 10, ["", "/b"]), (7, 1, 5, ["/c"])]
    assert [r.client_share for r in rows] == [2 / 3, 1 / 3]
