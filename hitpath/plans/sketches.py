"""Approximate traffic figures in bounded memory.

- Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) at a
  relative standard deviation of 1%: each task keeps a fixed-size register
  array per group and the arrays merge in the shuffle. Many small groups use
  HLL sketches, which count few values almost exactly.
- Top URLs use mergeable Misra-Gries summaries: each task folds its Arrow
  batches into at most ``counters`` URL counters; the per-task summaries
  are summed per URL. Every estimate is below the exact count by at most
  ``N / (counters + 1)`` for ``N`` requests, whatever the number of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.operators.parsing import parse_access_log
from hitpath.plans.tables import current_vocabulary, parsed_records, templated_kept
from hitpath.runtime import ship_package
from hitpath.sources.access_log import read_access_lines, table_path

DISTINCT_RSD = 0.01
SKETCH_BITS = 14


def _distinct(spark: SparkSession, tables_dir: str, column: str, rsd: float) -> DataFrame:
    """Copies of a line change no distinct count, so lines are not de-duplicated first."""
    lines = read_access_lines(spark, table_path(tables_dir, "access_lines")).select("line")
    return parse_access_log(lines).agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_distinct_ips(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct client addresses of the parsed log."""
    return _distinct(spark, tables_dir, "ip", rsd)


def approx_distinct_urls(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct raw URLs of the parsed log, the empty one included."""
    return _distinct(spark, tables_dir, "url", rsd)


def clients_per_template(hits: DataFrame) -> DataFrame:
    """``template, clients``: estimated distinct ``ip`` of each template, near exact for small groups."""
    return hits.groupBy("template").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", SKETCH_BITS)).cast("double").alias("clients")
    )


def approx_clients_per_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per vocabulary template of the filtered log."""
    kept = templated_kept(spark, tables_dir)
    return current_vocabulary(kept).join(clients_per_template(kept), "template").select(
        "template_id", "template", "clients"
    )


def _misra_gries(counters: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"key": summary.index.astype(object), "n": summary.to_numpy()})

    return fold


def heavy_hitters(values: DataFrame, column: str, counters: int) -> DataFrame:
    """``key, n``: summed Misra-Gries counters of ``column`` (underestimates)."""
    ship_package(values.sparkSession)
    summaries = values.select(F.col(column).alias("key")).mapInPandas(
        _misra_gries(counters), "key string, n long"
    )
    return summaries.groupBy("key").agg(F.sum("n").alias("n"))


def approx_top_urls(
    spark: SparkSession, tables_dir: str, k: int = 100, counters: int = 2000
) -> DataFrame:
    """The most requested raw URLs with approximate counts, at most ``k`` rows."""
    est = heavy_hitters(parsed_records(spark, tables_dir, ["url"]), "url", counters)
    return (
        est.orderBy(F.desc("n"), F.asc("key"))
        .limit(k)
        .select(F.col("key").alias("url"), F.col("n").cast("bigint").alias("requests"))
    )
