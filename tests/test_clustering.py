"""k-means invariants and the fixed-centre assignment."""

from __future__ import annotations

import math
import random

from table_checks import tables
from hitpath.operators import clustering as cl
from hitpath.plans import clustering, vectors


def test_kmeans_clusters_partition_the_clients(spark):
    d = tables("sf0.01")
    scaled = {r["ip"]: r["vector"] for r in vectors.scaled_feature_vectors(spark, d).collect()}
    rows = clustering.kmeans_cluster_clients(spark, d).collect()
    members = [ip for r in rows for ip in r["ips"]]
    assert sorted(members) == sorted(scaled)
    assert len(rows) <= 35
    for r in rows:
        assert r["size"] == len(r["ips"]) and r["ips"] == sorted(r["ips"])
    where = {ip: r["cluster"] for r in rows for ip in r["ips"]}
    by_vector = {}
    for ip, v in scaled.items():
        by_vector.setdefault(tuple(v), set()).add(where[ip])
    assert all(len(c) == 1 for c in by_vector.values())


def test_well_separated_blobs_are_recovered(spark):
    rnd = random.Random(5)
    rows = []
    for c in range(3):
        for i in range(30):
            rows.append((f"c{c}-{i:02d}", [c * 100.0 + rnd.random(), c * -50.0 + rnd.random()]))
    df = spark.createDataFrame(rows, "ip string, vector array<double>")
    out = clustering.kmeans_clusters(df, k=3, max_iter=15, seed=1).collect()
    groups = sorted(sorted({ip.split("-")[0] for ip in r["ips"]}) for r in out)
    assert groups == [["c0"], ["c1"], ["c2"]]


def test_assignment_is_nearest_centre(spark):
    d = tables("sf0.01")
    scaled = {r["ip"]: r["vector"] for r in vectors.scaled_feature_vectors(spark, d).collect()}
    firsts = sorted(scaled)[:35]
    centres = [scaled[ip] for ip in firsts]
    for r in clustering.kmeans_assign(spark, d).collect():
        dists = [math.dist(scaled[r["ip"]], c) for c in centres]
        best = min(dists)
        assert abs(r["distance"] - best) < 1e-9
        assert dists[r["cluster"]] - best < 1e-9
    assert all(
        r["distance"] == 0.0
        for r in clustering.kmeans_assign(spark, d).collect() if r["ip"] in firsts
    )


def test_index_prefix(spark):
    d = tables("sf0.01")
    rows = sorted(vectors.index_clients(spark, d).collect(), key=lambda r: r["client_index"])
    assert [r["client_index"] for r in rows] == list(range(len(rows)))
    assert [r["ip"] for r in rows] == sorted((r["ip"] for r in rows), key=lambda s: s.encode())
    assert all(r["vector"][0] == float(r["client_index"]) for r in rows)


def test_centres_table(spark):
    df = spark.createDataFrame([("a", [0.0]), ("b", [10.0])], "ip string, vector array<double>")
    model = cl.kmeans_fit(df, k=2, max_iter=5, seed=3)
    got = sorted(r["center"][0] for r in cl.centres_table(spark, model).collect())
    assert got == [0.0, 10.0]


def test_kmeans_fit_gives_k_centres_of_the_vector_width(spark):
    d = tables("sf0.01")
    width = len(vectors.valid_feature_vectors(spark, d).first()["vector"])
    centres = clustering.kmeans_fit(spark, d).collect()
    assert sorted(r["cluster"] for r in centres) == list(range(35))
    assert all(len(r["center"]) == width for r in centres)


def test_cluster_clients_runs_all_stages(spark, tmp_path):
    import os

    from hitpath.plans import behaviour
    from hitpath.sources.access_log import read_log_text

    d = tables("sf0.01")
    out = str(tmp_path / "run")
    rows = clustering.cluster_clients(spark, d, out_dir=out).collect()
    clients = {r["ip"] for r in behaviour.vectorize_clients(spark, d).collect()}
    members = [ip for r in rows for ip in r["ips"]]
    assert sorted(members) == sorted(clients)
    assert len(rows) <= 35 and all(r["size"] == len(r["ips"]) for r in rows)
    for part in ("filter/filter-urls", "filter/filter-total-urls.txt", "vocabulary/know-urls",
                 "vectors/vector-params", "scaling/norm", "scaling/vector-norm", "kmeans/kmeans-result"):
        assert read_log_text(spark, os.path.join(out, part)).count() > 0, part
    lines = read_log_text(spark, os.path.join(out, "kmeans", "kmeans-result")).collect()
    assert sorted(ip for r in lines for ip in r["line"].split(";")) == sorted(clients)
