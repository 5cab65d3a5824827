"""Which bytes of log files have arrived, as unbroken stretches.

A line covers its own bytes and its line feed. Stretches are first put together within
ranges of a file's bytes and then over the whole file, so a file of any size is spread
over many tasks, and only its stretches come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a file whose lines one task takes together.
RANGE_BYTES = 64 * 1024 * 1024


def bytes_of(line: Column) -> Column:
    """Bytes that a line takes in its file, with its line feed."""
    return (F.octet_length(line) + 1).cast("bigint")


def _earlier_end(*keys: str) -> Column:
    """The furthest end of all stretches that start before a row's."""
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return F.max("end").over(before)


def joined(covered: DataFrame, *keys: str) -> DataFrame:
    """``keys, start, end, lines``: stretches that touch or overlap, put together."""
    opens = F.when(F.col("start") <= _earlier_end(*keys), 0).otherwise(1)
    running = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = covered.withColumn("opens", opens).withColumn("number", F.sum("opens").over(running))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("lines").alias("lines")
    ).drop("number")


def stretches(lines: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``server, file, start, end, lines``: covered bytes, ``end`` left out, by range of the file.

    ``lines`` has each physical line once, with its position and its ``size`` in bytes.
    """
    rows = lines.select(
        "server", "file", F.floor(F.col("byte_offset") / range_bytes).alias("range"),
        F.col("byte_offset").alias("start"), (F.col("byte_offset") + F.col("size")).alias("end"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    return joined(rows, "server", "file", "range").drop("range")


def with_gap_before(covered: DataFrame) -> DataFrame:
    """Add ``missing`` to stretches: the bytes that nothing covers between a stretch and those before it."""
    reached = F.coalesce(_earlier_end("server", "file"), F.lit(0))
    return covered.withColumn("missing", F.greatest(F.col("start") - reached, F.lit(0)))
