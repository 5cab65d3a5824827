"""Streams over files that arrive out of order, on log lines made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitpath.operators.parsing import parse_access_log, with_fields_where_parsed
from hitpath.sources.access_log import ACCESS_LINES_SCHEMA
from hitpath.streaming import jobs
from hitpath.streaming.shipped import read_shipped, seen_lines


def _line(minute: int) -> str:
    return (
        f'10.0.0.1 - - [01/Mar/2025:10:{minute:02d}:00 +0000] "GET /product/7 HTTP/1.1" '
        '200 12 "-" "Mozilla/5.0"'
    )


def _land(spark, folder: str, shipped: list[tuple[int, int]]) -> None:
    """One file for each ``(hour shipped, minute logged)``, in this order."""
    for hour, minute in shipped:
        row = ("web1", "access.log", minute * 200, dt.datetime(2025, 3, 1, hour), _line(minute))
        spark.createDataFrame([row], ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_line_shipped_late_is_kept_and_its_copy_is_not(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [(10, 0), (12, 1), (11, 2), (11, 2)])
    jobs.start_filter_log(read_shipped(spark, landing), out, str(tmp_path / "state")).awaitTermination()
    kept = [row["byte_offset"] for row in jobs.filter_log_result(spark, out).collect()]
    assert sorted(kept) == [0, 200, 400]


def test_a_late_hit_joins_two_visits(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [(10, 0), (12, 20), (11, 10), (13, 50)])
    jobs.start_sessionize(read_shipped(spark, landing), out, str(tmp_path / "state")).awaitTermination()
    visits = jobs.sessionize_result(spark, out).orderBy("session_id").collect()
    assert [(v["session_id"], v["end_epoch"] - v["start_epoch"], v["hits"]) for v in visits] == [
        (0, 1200, 3),
        (1, 0, 1),
    ]


def test_behaviour_records_cover_all_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [(10, 0), (12, 20), (11, 10), (13, 50)])
    jobs.start_client_features(read_shipped(spark, landing), out, str(tmp_path / "state")).awaitTermination()
    vocabulary = spark.createDataFrame([("/product/id_num",)], "template string")
    record, = jobs.client_features_result(spark, out, vocabulary).collect()
    assert (record["request_count"], record["total_bytes"], record["template_counts"]) == (4, 48, [4])
    assert (record["session_count"], record["session_seconds"], record["session_pace_sum"]) == (2, 1200, 400.0)


def test_counts_leave_out_copies(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [(10, 0), (12, 1), (11, 2), (11, 2)])
    jobs.start_url_counts(read_shipped(spark, landing), out, str(tmp_path / "state")).awaitTermination()
    assert [tuple(row) for row in jobs.url_counts_result(spark, out).collect()] == [("/product/7", 3)]


def test_a_copy_is_dropped_after_any_pause_and_restart(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    first, second = _line(0), _line(1)
    places = {first: 0, second: len(first) + 1}

    def ship(day: int, *lines: str) -> None:
        rows = [("web1", "access.log", places[line], dt.datetime(2025, 3, day), line) for line in lines]
        spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_url_counts(read_shipped(spark, landing), out, state).awaitTermination()

    ship(1, first)
    ship(20, first, second)
    ship(30, first, second)
    assert [tuple(row) for row in jobs.url_counts_result(spark, out).collect()] == [("/product/7", 2)]
    memory = seen_lines(f"{out}/seen").current(spark).collect()
    assert [(r["start"], r["end"], r["lines"]) for r in memory] == [(0, len(first) + len(second) + 2, 2)]


def test_hits_are_found_in_one_pass_over_a_batch(spark, tmp_path, capsys):
    other = _line(1).replace("/product/7", "/basket")
    rows = [("web1", "access.log", i * 200, dt.datetime(2025, 3, 1), line) for i, line in enumerate((_line(0), other))]
    spark.createDataFrame(rows, ACCESS_LINES_SCHEMA).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines")).withColumn("size", F.lit(200))
    hits = jobs._hits(lines)
    assert [(h["byte_offset"], h["ip"], h["epoch"] is None) for h in hits.orderBy("byte_offset").collect()] == [
        (0, "10.0.0.1", False),
        (200, None, True),
    ]
    capsys.readouterr()
    hits.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_the_vocabulary_grows_from_the_templates_of_the_records(spark, tmp_path):
    landing, out, words = (str(tmp_path / name) for name in ("landing", "out", "words"))
    # Made-up lines: the second has no valid time, so it is no hit, but its template counts.
    other = _line(1).replace("/product/7", "/product/7/reviews")
    undated = other.replace("01/Mar", "31/Feb")
    for place, line in ((0, _line(0)), (1000, undated), (2000, other)):
        row = ("web1", "access.log", place, dt.datetime(2025, 3, 1), line)
        spark.createDataFrame([row], ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if place:
            jobs.start_client_features(read_shipped(spark, landing), out, str(tmp_path / "state")).awaitTermination()
            found = jobs.found_templates(spark, out)
            jobs.start_vocabulary(found, words, str(tmp_path / "words-state")).awaitTermination()
            vocabulary = jobs.vocabulary_result(spark, words)
            assert sorted(tuple(row) for row in vocabulary.collect()) == [
                ("/product/id_num", 0),
                ("/product/id_num/reviews", 1),
            ]
    record, = jobs.client_features_result(spark, out, vocabulary).collect()
    assert (record["request_count"], record["template_counts"]) == (2, [1, 1])


def test_one_match_tests_a_line_and_gives_its_fields(spark):
    # Made-up lines: the shortest that fits, one with a line feed, and some that do not fit.
    lines = [_line(0), ' - u [t] "" 2 3 "r" ""', "a\n" + _line(1), _line(2)[:-1], "", "\n" * 9, None]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    fields = with_fields_where_parsed(table)
    parsed = fields.where(F.col("request").isNotNull())
    assert sorted(parsed.collect()) == sorted(parse_access_log(table).select(*parsed.columns).collect())
    assert (fields.count(), parsed.count()) == (7, 3)
