"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hitpath.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (``a``, ``b``: bigint).

    Each round points the larger neighbours of every node at its smallest
    neighbour, then does the same among the smaller ones, which leaves one
    star per component after a number of rounds that grows with the logarithm
    of the graph. Smallest neighbours are stored before they are joined back, so
    a node that holds a large share of all links is only summed and joined in
    parts that Spark can split.

    Returns ``node, component``. Links with a null end and links from a node to
    itself are ignored; repeated links count once; no links give no rows.
    """
    links, size = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while size[0]:
        both = links.union(links.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "low")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(least.where("low < a").select("a", "low")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links, now = _stored(small.union(lower))
        if now == size:
            break
        size = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _stored(links: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Stored distinct links, and their number and a digest that tell if they changed."""
    seen = Observation()
    state = (F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("digest"))
    links = saved(links.distinct().observe(seen, *state), "links")
    return links, (seen.get["links"], seen.get["digest"])
