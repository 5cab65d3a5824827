"""Typed ingest, in one run and in restartable incremental runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_checks import  tables
from hitpath.plans.tables import access_lines


def test_the_lines_of_one_run_are_spread_however_many_files_there_are(spark, tmp_path, capsys):
    rows = spark.read.parquet(os.path.join(tables("odd"), "access_lines.parquet"))
    rows.repartition(32).write.parquet(str(tmp_path / "access_lines.parquet"))
    access_lines(spark, str(tmp_path), where=F.col("shipped_at") > F.lit("2025-03-10")).explain()
    assert "hashpartitioning(server" in capsys.readouterr().out
