"""Clustering jobs: fixed-centre assignment, k-means and the end-to-end run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED
from hitpath.operators import clustering as cl
from hitpath.plans import sql_parts as _q
from hitpath.operators.vocabulary import with_template
from hitpath.plans.behaviour import raw_client_vectors, write_vectors
from hitpath.plans.logs import write_filter_stage
from hitpath.plans.tables import HIT_FIELDS, KEY, current_vocabulary, kept_lines, typed_hits
from hitpath.plans.vectors import (
    scaled_feature_vectors,
    valid_feature_vectors,
    write_scaling,
)
from hitpath.plans.vocabulary import write_vocabulary
from hitpath.operators.parsing import parse_access_log
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import write_lines, write_parquet


def write_members(members: DataFrame, out_dir: str) -> DataFrame:
    """Write cluster members as Parquet and as one ``ip;ip;...`` line per cluster."""
    table = write_parquet(members, os.path.join(out_dir, "clusters"))
    write_lines(table.orderBy("cluster"), F.array_join("ips", ";"), os.path.join(out_dir, "kmeans-result"))
    return table


def kmeans_fit(
    spark: SparkSession,
    tables_dir: str,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """k-means centres of the scaled exported vectors: ``cluster, center``."""
    model = cl.kmeans_fit(scaled_feature_vectors(spark, tables_dir), k, max_iter, seed)
    return cl.centres_table(spark, model)


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Nearest of the fixed centres (the first ``k`` clients' scaled vectors)."""
    scaled = scaled_feature_vectors(spark, tables_dir)
    return cl.assign_to_centres(scaled, cl.first_vectors_as_centres(scaled, k))


def cluster_members(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = KMEANS_K
) -> DataFrame:
    """Members of each non-empty fixed-centre cluster; writes the cluster file."""
    out = new_run_dir(spark, out_dir, "cluster_members")
    return write_members(cl.cluster_members(kmeans_assign(spark, tables_dir, k)), out)


def cluster_profiles(spark: SparkSession, tables_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Size and mean raw vector of each fixed-centre cluster."""
    assigned = kmeans_assign(spark, tables_dir, k)
    return cl.cluster_profiles(assigned, valid_feature_vectors(spark, tables_dir))


def kmeans_clusters(
    vectors: DataFrame,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """Fit k-means to ``ip, vector`` and list each cluster's members."""
    model = cl.kmeans_fit(vectors, k, max_iter, seed)
    return cl.cluster_members(cl.assign_with_model(model, vectors))


def kmeans_cluster_clients(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """k-means groups of the scaled exported vectors; writes the cluster file."""
    out = new_run_dir(spark, out_dir, "kmeans_cluster_clients")
    return write_members(kmeans_clusters(scaled_feature_vectors(spark, tables_dir, out), k, max_iter, seed), out)


def kmeans_cluster_clients_compat(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """k-means as the legacy pipeline ran it, with the unscaled client index prefixed."""
    out = new_run_dir(spark, out_dir, "kmeans_cluster_clients_compat")
    indexed = cl.index_clients(scaled_feature_vectors(spark, tables_dir)).select("ip", "vector")
    indexed = write_parquet(indexed, os.path.join(out, "indexed"))
    return write_members(kmeans_clusters(indexed, k, max_iter, seed), out)


def current_vectors(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stages 1 to 4 of :func:`cluster_clients`: the vocabulary, the raw and the scaled client vectors."""
    kept_table, _ = write_filter_stage(kept_lines(spark, tables_dir), os.path.join(out, "filter"))

    records = parse_access_log(kept_table).select(*KEY, *HIT_FIELDS)
    templated = write_parquet(with_template(records), os.path.join(out, "templated"))
    vocab = current_vocabulary(templated, os.path.join(out, "vocabulary"))
    write_vocabulary(vocab, os.path.join(out, "vocabulary", "know-urls"))

    hits = typed_hits(templated, vocab, compat_time=True)
    raw = write_vectors(raw_client_vectors(hits, vocab), os.path.join(out, "vectors"), "vector-params")

    _, scaled = write_scaling(raw, os.path.join(out, "scaling"))
    return vocab, raw, scaled


def cluster_clients(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """All five stages, raw log to clusters of client addresses.

    1. filter: kept lines and their count (``kept/``, ``filter-urls/``);
    2. vocabulary of the kept lines (``know-urls/``);
    3. raw client vectors by the legacy feature rules (``vector-params/``);
    4. statistics and scaled vectors (``norm/``, ``vector-norm/``);
    5. k-means clusters (``kmeans-result/``).

    Each stage reads the previous stage's written output, so a lost
    executor never recomputes more than one stage.
    """
    out = new_run_dir(spark, out_dir, "cluster_clients")
    _, _, scaled = current_vectors(spark, tables_dir, out)
    return write_members(kmeans_clusters(scaled, k, max_iter, seed), os.path.join(out, "kmeans"))


# SQL (DuckDB) for the fixed-centre assignment; see ``sql_parts``.

_ASSIGN = _q.with_ctes(_q.VECTORS, _q.STATS, _q.SCALED) + """,
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY ip) - 1 AS INTEGER) AS c, vector AS cv
  FROM scaled ORDER BY ip LIMIT 35
),
d AS (
  SELECT s.ip, ce.c,
         sqrt(list_sum(list_transform(generate_series(1, len(s.vector)),
                                      lambda i: (s.vector[i] - ce.cv[i]) * (s.vector[i] - ce.cv[i])))) AS dist
  FROM scaled s CROSS JOIN centres ce
),
assign AS (
  SELECT ip, CAST(arg_min(c, (dist, c)) AS INTEGER) AS cluster, min(dist) AS distance FROM d GROUP BY ip
)
"""

KMEANS_ASSIGN_SQL = _ASSIGN + "SELECT ip, cluster, distance FROM assign"

CLUSTER_MEMBERS_SQL = _ASSIGN + """
SELECT cluster, CAST(count(*) AS BIGINT) AS size, list(ip ORDER BY ip) AS ips FROM assign GROUP BY cluster"""

CLUSTER_PROFILES_SQL = _ASSIGN + """,
raw AS (
  SELECT a.cluster, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS p
  FROM assign a JOIN vectors v USING (ip)
),
means AS (SELECT cluster, p, avg(x) AS m FROM raw GROUP BY cluster, p)
SELECT a.cluster, CAST(a.size AS BIGINT) AS size, m.mean_vector
FROM (SELECT cluster, count(*) AS size FROM assign GROUP BY cluster) a
JOIN (SELECT cluster, list(m ORDER BY p) AS mean_vector FROM means GROUP BY cluster) m USING (cluster)"""
