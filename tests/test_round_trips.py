"""Written layouts read back to the same tables, and plans stay on built-in operators."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_checks import tables
from hitpath.plans import behaviour, logs, vocabulary
from hitpath.sources.access_log import read_log_text
from hitpath.sources.vector_lines import classify_vector_lines, parse_vocabulary_lines, valid_vectors


def test_vocabulary_file_round_trip(spark):
    out = tempfile.mkdtemp(prefix="hitpath-rt-")
    v = vocabulary.build_url_vocabulary(spark, tables("sf0.01"), out_dir=os.path.join(out, "v"))
    back = parse_vocabulary_lines(read_log_text(spark, os.path.join(out, "v", "know-urls")))
    assert sorted(back.collect()) == sorted(v.collect())


def test_vector_lines_round_trip(spark):
    out = tempfile.mkdtemp(prefix="hitpath-rt-")
    vec = behaviour.vectorize_clients(spark, tables("sf0.01"), out_dir=os.path.join(out, "vec"))
    back = valid_vectors(classify_vector_lines(read_log_text(spark, os.path.join(out, "vec", "vector-params"))))
    assert sorted(back.collect()) == sorted(vec.collect())


def test_filtered_text_round_trip(spark):
    out = tempfile.mkdtemp(prefix="hitpath-rt-")
    kept = logs.filter_raw_log(spark, tables("sf0.01"), out_dir=os.path.join(out, "f"))
    text = read_log_text(spark, os.path.join(out, "f", "filter-urls"))
    assert sorted(r["line"] for r in text.collect()) == sorted(r["line"] for r in kept.collect())
    count = read_log_text(spark, os.path.join(out, "f", "filter-total-urls.txt")).first()["line"]
    assert int(count) == kept.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_prunes_the_scan(spark):
    plan = _plan(behaviour.client_features(spark, tables("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "shipped_at" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]


def test_time_filter_reaches_the_scan(spark):
    from hitpath.plans.tables import access_lines

    df = access_lines(spark, tables("sf0.01"), where=F.col("shipped_at") > F.lit("2025-03-10"))
    assert "PushedFilters: [IsNotNull(shipped_at), GreaterThan(shipped_at" in _plan(df)


def test_coarse_scan_is_spread_before_per_line_work(spark):
    from hitpath.plans.tables import kept_lines

    plan = _plan(kept_lines(spark, tables("sf0.01")))
    scan_side = plan.split("Exchange hashpartitioning(server")[1]
    assert "RLIKE" not in scan_side and "regexp_extract" not in scan_side


def test_feature_record_joins_add_no_shuffle(spark):
    plan = _plan(behaviour.client_features(spark, tables("sf0.01")))
    # counters by ip; visits by (ip, epoch) then ip; template counts by (ip, template_id) then ip
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("Exchange hashpartitioning(ip#") >= 3
