"""Writers for the job outputs.

Tables are written as Parquet; the delimited text layouts of the legacy
pipeline (plain lines, ``template|index``, ``ip;v0;v1;...``) are written
with ``concat_ws`` and the text writer. Writes run in parallel, one file per
partition; ``single_file=True`` gathers a small output into one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parquet_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet, counting its rows during the same job."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there.

    Only a missing path or a folder without data files counts as nothing written;
    any other failure is raised, so that it is never taken for a first run.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def write_lines(
    df: DataFrame, line: Column | str, path: str, single_file: bool = False, order_by: Sequence[str] = ()
) -> None:
    """Write one text line per row; a single file holds them in the order of ``order_by``."""
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    df.select(F.col(line) if isinstance(line, str) else line).write.mode("errorifexists").text(path)


def write_delimited(
    df: DataFrame,
    columns: Sequence[Column | str],
    sep: str,
    path: str,
    single_file: bool = False,
    order_by: Sequence[str] = (),
) -> None:
    """Write headerless ``sep``-separated lines of ``columns``.

    Array columns are expanded in place, so ``ip`` followed by a vector
    gives ``ip;v0;v1;...``.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    write_lines(df, F.concat_ws(sep, *parts), path, single_file, order_by)


def write_number(spark: SparkSession, value: int, path: str) -> None:
    """Write a single integer as a one-line text file."""
    spark.createDataFrame([(str(value),)], "value string").repartition(1).write.mode(
        "errorifexists"
    ).text(path)


def vector_text(vector: Column) -> Column:
    """A double array as text, whole numbers written without a decimal point."""
    return F.array_join(
        F.transform(
            vector,
            lambda x: F.when(
                (x == F.floor(x)) & (F.abs(x) < F.lit(1e15)), x.cast("bigint").cast("string")
            ).otherwise(x.cast("string")),
        ),
        ";",
    )
