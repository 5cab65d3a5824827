"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards of bounded size. Each shard is a ball tree, and a
node's centre and radius bound every inner product inside it. A query opens nodes
by falling bound and stops once the bound falls below its k-th best score, so the
result is exact and most of a shard is never looked at.

The k-th score is shared between shards: a query first searches the shard it lies
in itself, and all other shards start from the score it brings from there. Queries
travel in blocks, so a task holds one shard and one block, whatever the table's size.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table, saved
from hitpath.runtime import ship_package

SHARD = 16_384
BLOCK = 4_096
LEAF = 64


class BallTree(NamedTuple):
    """Nodes with centre and radius; ``order[start:end]`` are the rows of a node."""

    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    ranges: list[tuple[int, int]]
    children: list[tuple[int, int] | None]


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> BallTree:
    """Halve the rows along the widest dimension until ``leaf`` or fewer are left."""
    order = np.arange(len(vectors))
    ranges, children, centres, radii = [(0, len(vectors))], [], [], []
    for at, (start, end) in enumerate(ranges):  # grows while it is read
        rows = vectors[order[start:end]]
        centres.append(rows.mean(axis=0))
        radii.append(np.sqrt(((rows - centres[at]) ** 2).sum(axis=1).max()))
        if end - start <= leaf or radii[at] == 0:
            children.append(None)
            continue
        half = (end - start) // 2
        split = np.argpartition(rows[:, np.ptp(rows, axis=0).argmax()], half)
        order[start:end] = order[start:end][split]
        children.append((len(ranges), len(ranges) + 1))
        ranges += [(start, start + half), (start + half, end)]
    return BallTree(order, np.array(centres), np.array(radii), ranges, children)


def _exact(vectors: np.ndarray, queries: np.ndarray) -> type:
    """A number type in which all inner products are exact."""
    largest = [int(abs(x).max()) if x.size else 0 for x in (vectors.astype(object), queries.astype(object))]
    bound = largest[0] * largest[1] * max(1, vectors.shape[1])
    if bound >= 2**63:
        raise OverflowError("inner products of these vectors do not fit 64 bits")
    return np.float64 if bound < 2**53 else np.int64


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of each query's ``k`` best rows that reach its ``known`` score.

    Rows with the query's own id are left out; equal scores go to smaller ids.
    """
    tree = build_tree(vectors.astype(np.float64))
    kind = _exact(vectors, queries)
    rows, ids = vectors[tree.order].astype(kind), ids[tree.order]
    asked = queries.astype(np.float64)
    reach = np.linalg.norm(asked, axis=1)[:, None] * tree.radii
    bounds = asked @ tree.centres.T + reach
    bounds += 1e-9 * (np.abs(bounds) + reach) + 1e-6
    found = []
    for query_id, query, bound, least in zip(query_ids.tolist(), queries.astype(kind), bounds.tolist(), known.tolist(), strict=True):
        best: list[tuple[int, int]] = []
        nodes = [(-bound[0], 0)]
        while nodes and -nodes[0][0] >= least:
            node = heapq.heappop(nodes)[1]
            if (below := tree.children[node]) is not None:
                for child in below:
                    if bound[child] >= least:
                        heapq.heappush(nodes, (-bound[child], child))
                continue
            start, end = tree.ranges[node]
            scores = rows[start:end] @ query
            good = np.flatnonzero(scores >= least)
            if len(good):
                best += [(-int(s), i) for s, i in zip(scores[good].tolist(), ids[start:end][good].tolist()) if i != query_id]
                best = heapq.nsmallest(k, best)
                if len(best) == k:
                    least = max(least, -best[-1][0])
        found += [(query_id, i, -s) for s, i in best]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` (bigint) and ``vector`` (array of bigint); ``is_query``
    is a condition on ``vec_id``. Returns ``query_id, rank`` (from 1), ``vec_id`` and
    ``score``; equal scores rank by ``vec_id``; a query has fewer rows if there are
    fewer candidates, and none if it is alone. Rows with a null id, a null vector or
    a null in it take no part. An id that occurs again counts once, with its smallest
    vector. Vectors only meet vectors of the same length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = saved(
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
        .where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector")),
        "vectors",
    )
    totals = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    shards, blocks = (-(-max(1, n) // size) for n, size in zip(totals, (SHARD, BLOCK), strict=True))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = rows.withColumn("shard", part(shards))
    queries = rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"))
    keys = ["length", "shard", "block"]
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.withColumn("block", every_block).select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "vector")])

    def meet(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if shard.empty or block.empty:
            return pd.DataFrame(columns=names, dtype="int64")
        found = search(
            shard["vec_id"].to_numpy(), np.stack(shard["vector"]), block["vec_id"].to_numpy(),
            np.stack(block["vector"]), block["least"].fillna(-np.inf).to_numpy(float), k,
        )
        return pd.DataFrame(found, columns=names, dtype="int64")

    def met(asked: DataFrame) -> DataFrame:
        asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in keys], "vec_id", "vector", "least")
        return held.groupBy(*keys).cogroup(asked.groupBy(*[f"asked_{c}" for c in keys])).applyInPandas(
            meet, "query_id bigint, vec_id bigint, score bigint"
        )

    home = saved(met(queries.withColumn("least", F.lit(None).cast("double"))), "home-scores")
    reached = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least"))
    others = (
        queries.join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .withColumnRenamed("shard", "own")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard <> own")
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.union(met(others)).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth row of ``embeddings``, in whole 256ths.

    Vectors with a component that is null or not finite take no part.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
