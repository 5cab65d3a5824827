"""Jobs on exported behaviour-vector lines (``feature_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.operators import scaling
from hitpath.plans import sql_parts as _q
from hitpath.operators.clustering import index_clients as prefix_client_index
from hitpath.plans.tables import classified_feature_lines
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import vector_text, write_delimited, write_lines, write_parquet
from hitpath.sources.vector_lines import rejected_lines, valid_vectors


def load_feature_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid vector lines as ``ip, vector``; invalid lines go to a quarantine.

    The classified lines are written once; the valid rows and the
    quarantine (``rejected/``) are both read from that write.
    """
    out = new_run_dir(spark, out_dir, "load_feature_lines")
    classified = write_parquet(classified_feature_lines(spark, tables_dir), os.path.join(out, "classified"))
    write_parquet(rejected_lines(classified), os.path.join(out, "rejected"))
    return valid_vectors(classified)


def rejected_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct vector lines that fail validation, verbatim."""
    return rejected_lines(classified_feature_lines(spark, tables_dir))


def valid_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_vectors(classified_feature_lines(spark, tables_dir))


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position: sum, count and population standard deviation."""
    return scaling.feature_stats(valid_feature_vectors(spark, tables_dir))


def scaled_feature_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scaled valid vectors, written to ``scaled/``.

    Statistics, scaling, ranking and clustering each read the vectors again, so
    the lines are parsed once and the numbers written.
    """
    out = new_run_dir(spark, out_dir, "scaled_feature_vectors")
    vec = write_parquet(valid_feature_vectors(spark, tables_dir), os.path.join(out, "valid"))
    return write_parquet(scaling.normalize_vectors(vec, scaling.feature_stats(vec)), os.path.join(out, "scaled"))


def write_scaling(vectors: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write statistics (``sum;count;stddev`` per position) and scaled vectors.

    Returns the written statistics and scaled vectors.
    """
    stats = write_parquet(scaling.feature_stats(vectors), os.path.join(out_dir, "stats"))
    write_delimited(
        stats,
        [F.col("total").cast("string"), F.col("n").cast("string"), F.col("stddev").cast("string")],
        ";",
        os.path.join(out_dir, "norm"),
        single_file=True,
        order_by=["pos"],
    )
    scaled = write_parquet(scaling.normalize_vectors(vectors, stats), os.path.join(out_dir, "scaled"))
    line = F.concat_ws(";", F.col("ip"), vector_text(F.col("vector")))
    write_lines(scaled, line, os.path.join(out_dir, "vector-norm"))
    return stats, scaled


def normalize_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Absolute z-scores of the valid vectors; writes quarantine, statistics and vectors."""
    out = new_run_dir(spark, out_dir, "normalize_vectors")
    classified = write_parquet(classified_feature_lines(spark, tables_dir), os.path.join(out, "classified"))
    write_parquet(rejected_lines(classified), os.path.join(out, "rejected"))
    _, scaled = write_scaling(valid_vectors(classified), out)
    return scaled


def feature_histogram(
    spark: SparkSession, tables_dir: str, position: int = 0, bins: int = 10
) -> DataFrame:
    """Valid lines per equal-width bin of one vector position."""
    vec = valid_feature_vectors(spark, tables_dir)
    return scaling.histogram(vec.select(F.col("vector")[position].alias("x")), "x", bins)


def index_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled vectors with the client's 0-based address rank prefixed, unscaled."""
    return prefix_client_index(scaled_feature_vectors(spark, tables_dir))


def approx_feature_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of every position, from mergeable per-position sketches.

    ``percentile_approx`` keeps a bounded summary per position (relative rank
    error about ``1 / accuracy``), combined map-side, so memory does not grow
    with the number of vectors.
    """
    vec = valid_feature_vectors(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_pos = (
        vec.select(F.posexplode("vector").alias("pos", "x"))
        .groupBy("pos")
        .agg(F.percentile_approx("x", qs, accuracy).alias("v"))
    )
    return per_pos.select(
        F.col("pos").cast("int").alias("pos"),
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("_i", "z"),
    ).select("pos", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


# SQL (DuckDB) stating each job's result; see ``sql_parts``.

LOAD_FEATURE_LINES_SQL = _q.with_ctes(_q.VECTORS) + "SELECT ip, vector FROM vectors"

REJECTED_FEATURE_LINES_SQL = _q.with_ctes(_q.VECTORS) + """
SELECT line FROM fchk WHERE NOT ((all_num OR len(vals) = 0) AND width = (SELECT width FROM w))"""

FEATURE_STATS_SQL = _q.with_ctes(_q.VECTORS, _q.STATS) + "SELECT pos, total, n, stddev FROM stats"

NORMALIZE_VECTORS_SQL = _q.with_ctes(_q.VECTORS, _q.STATS, _q.SCALED) + "SELECT ip, vector FROM scaled"

FEATURE_HISTOGRAM_SQL = _q.with_ctes(_q.VECTORS) + """,
x AS (SELECT vector[1] AS x FROM vectors),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((x.x - b.lo) / ((b.hi - b.lo) / 10)) AS INTEGER) + 1, 10) END AS bin
  FROM x, b
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (g.bin - 1) * ((b.hi - b.lo) / 10) END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + g.bin * ((b.hi - b.lo) / 10) END AS upper,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS BIGINT) AS clients
FROM range(1, 11) g(bin), b
ORDER BY bin"""

INDEX_CLIENTS_SQL = _q.with_ctes(_q.VECTORS, _q.STATS, _q.SCALED) + """
SELECT ip, CAST(row_number() OVER (ORDER BY ip) - 1 AS BIGINT) AS client_index,
       list_concat([CAST(row_number() OVER (ORDER BY ip) - 1 AS DOUBLE)], vector) AS vector
FROM scaled"""
