"""Behaviour that only shows with many groups, gaps, failures or large tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hitpath.operators import clustering, features, ranking
from hitpath.plans import sketches
from hitpath.sources.sinks import read_if_written, write_lines


def test_small_groups_are_counted_within_five_percent(spark):
    hits = spark.range(3000 * 19).select(
        (F.col("id") % 3000).cast("string").alias("template"), F.col("id").cast("string").alias("ip")
    )
    worst = sketches.clients_per_template(hits).agg(F.max(F.abs(F.col("clients") - 19)).alias("off")).first()
    assert worst["off"] <= 19 * 0.05


def test_a_vocabulary_with_gaps_is_an_error(spark):
    counts = spark.createDataFrame([("a", 0, 1), ("a", 5, 2)], "ip string, template_id int, hits bigint")
    assert features.dense_template_counts(counts, 6).first()["template_counts"] == [1, 0, 0, 0, 0, 2]
    with pytest.raises(Exception, match="template id 5"):
        features.dense_template_counts(counts, 2).collect()


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"a damaged file, made up for this test")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken"), "a int").count()


def test_a_single_file_keeps_its_order(spark, tmp_path):
    rows = spark.range(5000).repartition(8)
    write_lines(rows, F.col("id").cast("string"), str(tmp_path / "out"), single_file=True, order_by=["id"])
    part, = (tmp_path / "out").glob("part-*")
    assert part.read_text().split() == [str(i) for i in range(5000)]


def test_ranks_above_the_single_window_limit(spark):
    words = [f"w{random.Random(i).randrange(10**9)}" for i in range(4000)]
    keys = spark.createDataFrame([(w,) for w in set(words)], "word string")
    ranked = ranking.number_in_order(keys, "word", "n", single_task_limit=300)
    assert [r.word for r in ranked.orderBy("n").collect()] == sorted(set(words))
    assert ranked.agg(F.max("n") - F.min("n")).first()[0] == len(set(words)) - 1


def test_ties_go_to_the_smallest_cluster(spark):
    vectors = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 0.0])], "ip string, vector array<double>")
    found = clustering.assign_to_centres(vectors, [[1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]])
    assert {tuple(r) for r in found.collect()} == {("a", 0, 1.0), ("b", 0, 0.0)}
