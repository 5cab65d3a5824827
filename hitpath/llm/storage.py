"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hitpath.runtime import new_run_dir
from hitpath.runtime import ship_package as _ship_package
from hitpath.sources.sinks import write_parquet

#: Rows of texts that a Python worker receives at once.
TEXTS_PER_BATCH = 1000


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and later steps do not repeat the work before this point.
    """
    return write_parquet(df, new_run_dir(df.sparkSession, None, job))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def ship_package(spark: SparkSession) -> None:
    """Prepare the session for functions that read whole texts in Python workers.

    Texts are sent in batches of at most ``TEXTS_PER_BATCH`` rows, as Spark's own
    10,000 long texts would fill a worker and the buffers beside the heap. A
    session that asks for smaller batches keeps them.
    """
    _ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)
