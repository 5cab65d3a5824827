"""An eight-line log followed by hand from raw lines to scaled vectors.

The lines, addresses and agents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hitpath.plans import behaviour, logs, reports, vectors, vocabulary

GOLDEN = [
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /product/1 HTTP/1.1" 200 100 "-" "Mozilla/5.0"',
    '10.0.0.1 - - [01/Jan/2024:00:00:05 +0000] "POST /product/2/reviews HTTP/1.1" 302 50 "-" "Mozilla/5.0"',
    '10.0.0.1 - - [01/Jan/2024:00:33:20 +0000] "GET /product/3 HTTP/1.1" 404 10 "-" "Mozilla/5.0"',
    '10.0.0.2 - - [01/Jan/2024:00:01:00 +0000] "HEAD /product/1?x=1 HTTP/1.1" 200 0 "-" "ExampleBot/1.0"',
    '10.0.0.3 - - [01/Jan/2024:00:02:00 +0000] "DELETE /product/9 HTTP/1.1" 500 20 "-" "Mozilla/5.0"',
    '10.0.0.4 - - [01/Jan/2024:00:03:00 +0000] "GET /product/1 HTTP/1.1" 200 100 "-" "Examplebot/2.1"',
    '10.0.0.1 - - [01/Jan/2024:00:04:00 +0000] "GET /image/1/product.png HTTP/1.1" 200 900 "-" "Mozilla/5.0"',
    '10.0.0.2 - - [01/Jan/2024:00:05:00 +0000] "GET /about HTTP/1.1" 200 70 "-" "Mozilla/5.0"',
]

COMPAT_VECTORS = [
    "10.0.0.1;3;5;2.0;1;0;1;1;1;0;160;2;0;1;0;0;2;1",
    "10.0.0.2;1;0;0.0;1;0;1;0;0;0;0;0;0;0;0;1;0;0",
    "10.0.0.3;1;0;0.0;1;0;0;0;0;1;20;0;0;0;1;0;1;0",
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    d = tempfile.mkdtemp(prefix="hitpath-golden-")
    shipped = dt.datetime(2024, 1, 1, 1, 0, 0)
    rows = [("edge-1", "/var/log/access.log", i * 100, shipped, line) for i, line in enumerate(GOLDEN)]
    # the shipper resends the first line
    rows.append(rows[0])
    spark.createDataFrame(
        rows, "server string, file string, byte_offset bigint, shipped_at timestamp, line string"
    ).write.parquet(os.path.join(d, "access_lines.parquet"))
    spark.createDataFrame([(v,) for v in COMPAT_VECTORS], "line string").write.parquet(
        os.path.join(d, "feature_lines.parquet"))
    spark.createDataFrame([("/product|0",), ("/product/id_num|1",)], "line string").write.parquet(
        os.path.join(d, "known_templates.parquet"))
    return d


def test_reports(spark, golden_dir):
    row = reports.log_totals(spark, golden_dir).first()
    assert (row["kept_lines"], row["distinct_ips"], row["distinct_urls"]) == (5, 4, 7)
    top = reports.url_count_report(spark, golden_dir).first()
    assert (top["url"], top["requests"]) == ("/product/1", 2)
    ext = reports.extension_count_report(spark, golden_dir).collect()
    assert [(r["extension"], r["requests"]) for r in ext] == [("png", 1)]


def test_filters(spark, golden_dir):
    def offsets(df):
        return sorted(r["byte_offset"] // 100 for r in df.collect())

    assert offsets(logs.filter_raw_log(spark, golden_dir)) == [0, 1, 2, 3, 4]
    assert 5 not in offsets(logs.filter_bots(spark, golden_dir))
    assert 6 not in offsets(logs.filter_unwanted_words(spark, golden_dir))
    assert 7 not in offsets(logs.filter_wanted_words(spark, golden_dir))
    assert offsets(logs.filter_static_assets(spark, golden_dir)) == [0, 1, 2, 3, 4, 5, 7]


def test_vocabulary(spark, golden_dir):
    got = {r["template"]: r["template_id"] for r in vocabulary.build_url_vocabulary(spark, golden_dir).collect()}
    assert got == {"/product": 0, "/product/id_num": 1, "/product/id_num/reviews": 2}


def test_compat_vectors(spark, golden_dir):
    got = {r["ip"]: r["vector"] for r in behaviour.vectorize_clients(spark, golden_dir).collect()}
    for line in COMPAT_VECTORS:
        ip, *vals = line.split(";")
        assert got[ip] == [float(v) for v in vals], ip


def test_default_features(spark, golden_dir):
    rec = {r["ip"]: r for r in behaviour.client_features(spark, golden_dir).collect()}
    first = rec["10.0.0.1"]
    assert (first["session_count"], first["session_pace_sum"]) == (2, 2.5)
    assert first["template_counts"] == [0, 2, 1]
    assert rec["10.0.0.2"]["template_counts"] == [1, 0, 0]


def test_stats_and_scaling(spark, golden_dir):
    stats = {r["pos"]: r for r in vectors.feature_stats(spark, golden_dir).collect()}
    assert stats[0]["total"] == 5 and stats[0]["n"] == 3
    assert stats[0]["stddev"] == pytest.approx(0.942809, abs=1e-6)
    scaled = {r["ip"]: r["vector"] for r in vectors.normalize_vectors(spark, golden_dir).collect()}
    assert [round(scaled[ip][0], 6) for ip in ("10.0.0.1", "10.0.0.2", "10.0.0.3")] == [1.414214, 0.707107, 0.707107]
    for pos in (3, 4, 11):
        assert all(v[pos] == 0.0 for v in scaled.values())
    for pos in range(17):
        col = [v[pos] for v in scaled.values()]
        assert all(x >= 0 for x in col)
        if any(col):
            assert sum(x * x for x in col) / len(col) == pytest.approx(1.0)


def test_unknown_template_counts_as_zero_in_compat(spark, golden_dir):
    enc = {r["byte_offset"] // 100: r["template_id"] for r in vocabulary.encode_known_templates(spark, golden_dir).collect()}
    assert enc[1] is None
    compat = {r["byte_offset"] // 100: r["template_id"]
              for r in vocabulary.encode_known_templates_compat(spark, golden_dir).collect()}
    assert compat[1] == 0 and compat[0] == 1
