"""Client numbering and k-means clustering of behaviour vectors.

Fitting uses Spark ML's k-means (k-means|| start, Euclidean distance).
Assignment to a fixed set of centres runs as an Arrow-batched pandas UDF:
the k centres (k x W numbers) travel once per task inside the function, and
each batch of vectors is compared with all centres in one vectorised numpy
step, instead of k x W interpreted lambda calls per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.config import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED
from hitpath.operators.ranking import number_in_order
from hitpath.runtime import parallelism, ship_package

_ASSIGNMENT = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
])


def index_clients(vectors: DataFrame) -> DataFrame:
    """Add ``client_index``, the 0-based rank of ``ip`` in ascending binary order,
    and prefix it, unscaled, to ``vector``."""
    numbered = number_in_order(vectors, "ip", "client_index")
    return numbered.select(
        "ip",
        F.col("client_index").cast("bigint").alias("client_index"),
        F.concat(F.array(F.col("client_index").cast("double")), F.col("vector")).alias("vector"),
    )


def _stable_layout(vectors: DataFrame, partitions: int) -> DataFrame:
    # k-means results depend on row order and partitioning; fix both so that
    # a fixed seed gives a repeatable fit.
    return vectors.repartition(partitions, "ip").sortWithinPartitions("ip")


def kmeans_fit(
    vectors: DataFrame,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
    partitions: int | None = None,
) -> KMeansModel:
    """Fit k-means to ``vector`` (array<double>) with Spark ML.

    The vectors are laid out in ``partitions`` partitions (the session's
    parallelism by default) sorted by address, so that a fixed seed gives
    the same model on the same cluster size.
    """
    n = partitions or parallelism(vectors.sparkSession)
    data = _stable_layout(vectors, n).select(
        "ip", array_to_vector("vector").alias("features")
    )
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(data)


def assign_with_model(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """``ip, cluster``: each vector's nearest centre of a fitted model.

    Prediction runs inside the JVM (Spark ML), with no Python worker.
    """
    features = vectors.select("ip", array_to_vector("vector").alias(model.getFeaturesCol()))
    return model.transform(features).select(
        "ip", F.col(model.getPredictionCol()).cast("int").alias("cluster")
    )


def centres_table(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """The k centres of a fitted model as ``cluster int, center array<double>``."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def nearest_centre(centres: list[list[float]]):
    """A pandas UDF mapping a vector to ``struct(cluster, distance)``.

    The nearest centre in Euclidean distance wins; ties go to the smallest
    cluster number.
    """
    c = np.asarray(centres, dtype=np.float64)

    @F.pandas_udf(_ASSIGNMENT)
    def assign(vec: pd.Series) -> pd.DataFrame:
        if len(vec) == 0:
            return pd.DataFrame({"cluster": pd.Series([], dtype="int32"),
                                 "distance": pd.Series([], dtype="float64")})
        x = np.stack(vec.to_numpy()).astype(np.float64)
        best, least = np.zeros(len(x), dtype="int32"), np.full(len(x), np.inf)
        for cluster, centre in enumerate(c):
            diff = x - centre
            d2 = np.einsum("ij,ij->i", diff, diff)
            nearer = d2 < least
            best[nearer], least[nearer] = cluster, d2[nearer]
        return pd.DataFrame({"cluster": best, "distance": np.sqrt(least)})

    return assign


def assign_to_centres(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``ip, cluster, distance`` for each vector against fixed centres."""
    if not centres:
        raise ValueError("at least one centre is needed")
    ship_package(vectors.sparkSession)
    udf = nearest_centre(centres)
    return vectors.select("ip", udf(F.col("vector")).alias("a")).select(
        "ip", "a.cluster", "a.distance"
    )


def first_vectors_as_centres(vectors: DataFrame, k: int = KMEANS_K) -> list[list[float]]:
    """The vectors of the ``k`` smallest addresses, in address order.

    Only ``k`` rows reach the driver: Spark keeps a bounded top-k per task.
    """
    rows = vectors.orderBy("ip").limit(k).select("vector").collect()
    return [list(r["vector"]) for r in rows]


def cluster_members(assignments: DataFrame) -> DataFrame:
    """Per non-empty cluster: ``cluster, size, ips`` (ascending binary order)."""
    return assignments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list("ip")).alias("ips"),
    ).select(F.col("cluster").cast("int"), F.col("size").cast("bigint"), "ips")


def cluster_profiles(assignments: DataFrame, raw_vectors: DataFrame) -> DataFrame:
    """Per cluster: ``cluster, size, mean_vector`` of the members' raw vectors."""
    joined = assignments.select("ip", "cluster").join(raw_vectors.select("ip", "vector"), "ip")
    per_pos = (
        joined.select("cluster", "ip", F.posexplode("vector").alias("pos", "x"))
        .groupBy("cluster", "pos")
        .agg(F.avg("x").alias("mean"))
    )
    sizes = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    means = per_pos.groupBy("cluster").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda s: s["mean"]
        ).alias("mean_vector")
    )
    return sizes.join(means, "cluster").select(
        F.col("cluster").cast("int"), F.col("size").cast("bigint"), "mean_vector"
    )
