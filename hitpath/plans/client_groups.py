"""Behaviour groups: learned once, applied to other clients, sized and described.

A learned model is a folder: the means and deviations that scale vectors (``stats/``)
and the labelled centres (``centres/``). Placing clients only reads it, so groups stay
the same from one log to the next.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitpath.config import FEATURE_COLUMNS, KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED
from hitpath.operators import clustering as cl
from hitpath.operators import scaling
from hitpath.plans.behaviour import vectorize_with_known_templates
from hitpath.plans.clustering import current_vectors, write_members
from hitpath.plans.vectors import load_feature_lines, normalize_vectors, write_scaling
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import write_parquet

CLUSTER_COUNTS = (1, 5, 10, 20, 35, 50)


def learn_groups(
    vectors: DataFrame,
    model_dir: str,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> None:
    """Fit k-means to scaled ``ip, vector`` rows and write the model to ``model_dir``."""
    _, scaled = write_scaling(vectors, model_dir)
    model = cl.kmeans_fit(scaled, k, max_iter, seed)
    write_parquet(cl.centres_table(vectors.sparkSession, model), os.path.join(model_dir, "centres"))


def place_in_groups(vectors: DataFrame, model_dir: str) -> DataFrame:
    """``ip, cluster, distance``: the nearest learned centre of each raw vector.

    Vectors are scaled with the learned means and deviations, never with their own.
    """
    read = vectors.sparkSession.read
    scaled = scaling.normalize_vectors(vectors, read.parquet(os.path.join(model_dir, "stats")))
    centres = read.parquet(os.path.join(model_dir, "centres")).orderBy("cluster").collect()
    return cl.assign_to_centres(scaled, [list(row["center"]) for row in centres])


def score_current_clients(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """Place every client of the current log in groups learned from the exported vectors."""
    out = new_run_dir(spark, out_dir, "score_current_clients")
    earlier = load_feature_lines(spark, tables_dir, os.path.join(out, "earlier"))
    learn_groups(earlier, os.path.join(out, "model"), k, max_iter, seed)
    current = vectorize_with_known_templates(spark, tables_dir, os.path.join(out, "current"))
    return place_in_groups(current, os.path.join(out, "model"))


def cluster_cost(vectors: DataFrame, k: int, max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED) -> DataFrame:
    """One row ``k, clusters, largest, cost`` for a fit of ``k`` centres to stored vectors.

    ``cost`` is the sum of squared distances to the nearest centre. The best single
    centre is the mean, which needs no fit.
    """
    if k == 1:
        centres = [[mean for mean, _ in scaling.fitted_scale(scaling.feature_stats(vectors))]]
    else:
        centres = [list(map(float, c)) for c in cl.kmeans_fit(vectors, k, max_iter, seed).clusterCenters()]
    sizes = cl.assign_to_centres(vectors, centres).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("clients"), F.sum(F.col("distance") * F.col("distance")).alias("cost")
    )
    return sizes.agg(
        F.lit(k).alias("k"), F.count(F.lit(1)).alias("clusters"), F.max("clients").alias("largest"), F.sum("cost").alias("cost")
    )


def choose_cluster_count(
    spark: SparkSession,
    tables_dir: str,
    counts: Sequence[int] = CLUSTER_COUNTS,
    out_dir: str | None = None,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """Compare k-means fits of the exported vectors over several cluster counts.

    All fits read the same stored vectors. No vectors give no rows.
    """
    scaled = normalize_vectors(spark, tables_dir, new_run_dir(spark, out_dir, "choose_cluster_count"))
    if scaled.isEmpty():
        return spark.createDataFrame([], "k int, clusters bigint, largest bigint, cost double")
    return reduce(DataFrame.union, (cluster_cost(scaled, k, max_iter, seed) for k in counts))


def describe_groups(assigned: DataFrame, vectors: DataFrame, vocabulary: DataFrame, top: int = 3) -> DataFrame:
    """Size, traffic and dominant templates of each cluster.

    ``assigned`` has ``ip, cluster``, ``vectors`` the raw ``ip, vector`` and ``vocabulary``
    ``template, template_id``. Vectors are summed by cluster and position before any
    ranking, so what is ranked is as small as the vocabulary.
    """
    values = assigned.join(vectors, "ip").select("cluster", F.posexplode("vector").alias("pos", "x"))
    sums = values.groupBy("cluster", "pos").agg(F.sum("x").cast("bigint").alias("hits"))

    places = Window.partitionBy("cluster").orderBy(F.desc("hits"), "template")
    templates = (
        sums.where("hits > 0")
        .join(vocabulary.select("template", (F.col("template_id") + len(FEATURE_COLUMNS)).alias("pos")), "pos")
        .withColumn("place", F.row_number().over(places))
        .where(F.col("place") <= top)
        .groupBy("cluster")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "template"))), lambda t: t["template"]).alias("top_templates"))
    )
    requests = sums.where(F.col("pos") == FEATURE_COLUMNS.index("request_count")).select("cluster", F.col("hits").alias("requests"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("clients"))
    every = Window.partitionBy(F.lit(0))
    return sizes.join(requests, "cluster").join(templates, "cluster", "left").select(
        "cluster",
        "clients",
        (F.col("clients") / F.sum("clients").over(every)).alias("client_share"),
        "requests",
        (F.col("requests") / F.sum("requests").over(every)).alias("request_share"),
        F.coalesce("top_templates", F.array().cast("array<string>")).alias("top_templates"),
    )


def client_type_share(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    top: int = 3,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """The behaviour groups of the current log by their shares of clients and requests.

    Clusters are those of ``clustering.cluster_clients``; their members are written too.
    """
    out = new_run_dir(spark, out_dir, "client_type_share")
    vocabulary, raw, scaled = current_vectors(spark, tables_dir, out)
    assigned = cl.assign_with_model(cl.kmeans_fit(scaled, k, max_iter, seed), scaled)
    assigned = write_parquet(assigned, os.path.join(out, "assigned"))
    write_members(cl.cluster_members(assigned), os.path.join(out, "kmeans"))
    return describe_groups(assigned, raw, vocabulary, top)
