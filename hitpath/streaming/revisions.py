"""A table that every micro-batch of a stream revises, of bounded size.

A micro-batch writes new rows for the keys it changes; the newest rows of a key count.
Every ``every`` batches the table is written whole, after which older changes are not
needed. Their folders are used again in turn, so the files do not grow with the number
of batches. A batch that Spark repeats after a failure reads what was there before it
and writes the same rows to the same place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitpath.sources.sinks import read_if_written

EVERY = 16


class Revisions:
    """The revised table in ``folder``, with ``columns`` (a DDL schema) and ``keys`` among them."""

    def __init__(self, folder: str, keys: tuple[str, ...], columns: str, every: int = EVERY):
        self._folder, self._keys, self._every = folder, keys, every
        self._schema = f"{columns}, batch long"

    def _changes(self, batch_id: int) -> str:
        return os.path.join(self._folder, "changes", f"slot={batch_id % (2 * self._every)}")

    def _whole(self, batch_id: int) -> str:
        return os.path.join(self._folder, "whole", f"slot={batch_id // self._every % 2}")

    def _rows_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        written = batch_id // self._every * self._every
        paths = [self._changes(b) for b in range(written, batch_id)]
        if written:
            paths.append(self._whole(written - 1))
        if not paths:
            return spark.createDataFrame([], self._schema)
        return self._newest(spark.read.schema(self._schema).parquet(*paths))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("batch").over(Window.partitionBy(*self._keys))
        return rows.withColumn("newest", newest).where(F.col("batch") == F.col("newest")).drop("newest")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batches before ``batch_id`` left it."""
        return self._rows_before(spark, batch_id).drop("batch")

    def touched(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Earlier rows of the keys that ``changes`` holds."""
        keys = list(self._keys)
        return self.before(changes.sparkSession, batch_id).join(changes.select(*keys).distinct(), keys, "left_semi")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace all rows of the keys in ``rows``."""
        spark = rows.sparkSession
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(self._changes(batch_id))
        if (batch_id + 1) % self._every == 0:
            written = batch_id + 1 - self._every
            changes = [self._changes(b) for b in range(written, batch_id + 1)]
            whole = [self._whole(written - 1)] if written else []
            rows = self._newest(spark.read.schema(self._schema).parquet(*changes, *whole))
            rows.write.mode("overwrite").parquet(self._whole(batch_id))

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Add the values of ``sums`` to those of the same keys."""
        keys = list(self._keys)
        both = self.touched(sums, batch_id).unionByName(sums)
        values = [F.sum(c).cast("bigint").alias(c) for c in sums.columns if c not in keys]
        self.write(both.groupBy(*keys).agg(*values), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The table after the last finished batch; no rows before the first."""
        changes = os.path.join(self._folder, "changes")
        last = read_if_written(spark, changes, self._schema).agg(F.max("batch")).first()[0]
        return self.before(spark, 0 if last is None else last + 1)
