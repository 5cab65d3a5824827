"""Approximate figures stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np

from table_checks import tables
from hitpath.plans import behaviour, reports, sketches, vectors, vocabulary
from hitpath.plans.sketches import heavy_hitters


def test_distinct_estimates(spark):
    for scale in ("sf0.01", "odd"):
        d = tables(scale)
        ips = reports.unique_ips_report(spark, d).count()
        urls = reports.unique_urls_report(spark, d).count()
        assert abs(sketches.approx_distinct_ips(spark, d).first()["estimate"] - ips) <= 0.05 * ips
        assert abs(sketches.approx_distinct_urls(spark, d).first()["estimate"] - urls) <= 0.05 * urls


def test_clients_per_template(spark):
    d = tables("sf0.01")
    exact = {r["template_id"]: r["clients"] for r in vocabulary.template_hit_counts(spark, d).collect()}
    est = {r["template_id"]: r["clients"] for r in sketches.approx_clients_per_template(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_urls_bounds(spark):
    d = tables("sf0.01")
    exact = {r["url"]: r["requests"] for r in reports.url_count_report(spark, d).collect()}
    n = sum(exact.values())
    got = {r["url"]: r["requests"] for r in sketches.approx_top_urls(spark, d, k=100).collect()}
    assert len(got) <= 100
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)
    kth = sorted(exact.values(), reverse=True)[99]
    assert all(u in got for u, c in exact.items() if c > kth + 0.002 * n)


def test_misra_gries_bound_with_few_counters(spark):
    rng = np.random.default_rng(3)
    values = [f"k{int(x)}" for x in rng.zipf(1.3, 20000) % 5000]
    df = spark.createDataFrame([(v,) for v in values], "key string").repartition(7)
    est = {r["key"]: r["n"] for r in heavy_hitters(df, "key", counters=50).collect()}
    exact = Counter(values)
    for k, c in exact.items():
        assert 0 <= c - est.get(k, 0) <= len(values) / 51 + 1e-9


def test_feature_quantiles_rank_error(spark):
    d = tables("sf0.01")
    vecs = [r["vector"] for r in vectors.valid_feature_vectors(spark, d).collect()]
    n = len(vecs)
    for r in vectors.approx_feature_quantiles(spark, d).collect():
        col = sorted(v[r["pos"]] for v in vecs)
        lo = sum(1 for x in col if x < r["value"])
        hi = sum(1 for x in col if x <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["pos"], r["q"])


def test_histograms_count_every_client(spark):
    d = tables("sf0.01")
    h = vectors.feature_histogram(spark, d).collect()
    assert [r["bin"] for r in h] == list(range(1, 11))
    assert sum(r["clients"] for r in h) == vectors.valid_feature_vectors(spark, d).count()
    c = behaviour.client_feature_histogram(spark, d).collect()
    assert sum(r["clients"] for r in c) == behaviour.client_features(spark, d).count()
