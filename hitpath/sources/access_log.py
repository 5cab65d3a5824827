"""Reading shipped access-log lines.

The log shipper delivers one row per line with the line's physical position
(``server``, ``file``, ``byte_offset``). A resent batch repeats its rows
exactly, so rows with the same position are copies of one physical line.

Because copies are identical, any per-line work (parsing, filtering,
projection) gives the same result for each copy. Jobs therefore do their
narrow per-line work first and remove copies afterwards with
:func:`dedupe_physical`, so that the de-duplication shuffle carries only the
key and the few columns the job still needs, and only for the rows that
survive its filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.config import LINE_KEY
from hitpath.runtime import parallelism

ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("shipped_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LINES_ONLY_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read shipped access-log lines with their declared schema."""
    return spark.read.schema(ACCESS_LINES_SCHEMA).parquet(path)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-column table of text lines (``line string``)."""
    return spark.read.schema(LINES_ONLY_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain-text log files (or ``part-*`` globs) into ``line`` rows."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def dedupe_physical(df: DataFrame) -> DataFrame:
    """Keep one row per physical line (server, file, byte_offset).

    ``df`` must carry the key columns, and its other columns must be derived
    from the shipped row alone. Copies of a line are identical, so their
    derived columns are too, and removing copies is a plain ``distinct``:
    a hash aggregate on all columns, which Spark runs in generated code
    (``dropDuplicates`` on the key would keep ``first()`` buffers of strings
    and fall back to a sort-based aggregate). Each key has at most a few
    copies, so the shuffle has no hot partition even when one client sends a
    large share of the traffic; input already hash-partitioned by the key
    (see :func:`spread_by_line`) needs no further shuffle.
    """
    missing = [c for c in LINE_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"de-duplication needs the line position columns, missing {missing}")
    return df.distinct()


def spread_by_line(df: DataFrame, always: bool = False) -> DataFrame:
    """Spread shipped rows over the cores when the files split too coarsely.

    A large table arrives in many splits and is left alone: its per-line
    work is narrow and runs where the data is read. When the scan yields
    fewer partitions than the session's parallelism (one large unsplittable
    file, say), the rows are hash-partitioned by line position and the
    copies of each line are removed right there, keeping the first copy by
    ``shipped_at``. Catalyst cannot push a filter on other columns below
    that window, so the costly per-line parsing and filtering then run on
    every core, and the later removal of copies finds its input already
    partitioned by position, so it adds no shuffle.

    With ``always`` the number of splits does not matter: rows chosen by a range
    of ``shipped_at`` lie in few splits of a large table, and the others are empty.
    """
    target = parallelism(df.sparkSession)
    if not always:
        try:
            splits = df.rdd.getNumPartitions()
        except Exception:
            return df
        if splits >= target:
            return df
    spread = df.repartition(*LINE_KEY) if always else df.repartition(target, *LINE_KEY)
    first = Window.partitionBy(*LINE_KEY).orderBy("shipped_at")
    return (
        spread.withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )
