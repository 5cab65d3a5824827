"""Moves of clients from one URL template to the next within a visit.

A client's hits are cut into slices of time, and each hit finds the next one inside
its slice. The last hit of a slice then meets the first one of the client's next slice.
So no task holds all hits of a client, however many it sends: only one row per slice
of its time comes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.config import LINE_KEY, SESSION_GAP_SECONDS

SLICE_SECONDS = 3600


def next_hits(hits: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``ip, hit, next``: every hit that the client's log goes on after, with the next one.

    ``hits`` has ``ip, epoch, template`` and the line position; hits are in order of
    epoch, then of their position. ``hit`` and ``next`` are structs of these columns.
    """
    hit = F.struct("epoch", *LINE_KEY, "template").alias("hit")
    sliced = hits.select("ip", F.floor(F.col("epoch") / slice_seconds).alias("slice"), hit)
    inside = sliced.select(
        "ip", "hit", F.lead("hit").over(Window.partitionBy("ip", "slice").orderBy("hit")).alias("next")
    )
    ends = sliced.groupBy("ip", "slice").agg(F.min("hit").alias("first"), F.max("hit").alias("last"))
    across = ends.select(
        "ip", F.col("last").alias("hit"), F.lead("first").over(Window.partitionBy("ip").orderBy("slice")).alias("next")
    )
    return inside.union(across).where(F.col("next").isNotNull())


def template_moves(hits: DataFrame, gap: int = SESSION_GAP_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``from_template, to_template, moves, clients`` within visits.

    A silence of ``gap`` seconds or more ends a visit; staying on a template is a move too.
    """
    moves = next_hits(hits, slice_seconds).where(F.col("next.epoch") - F.col("hit.epoch") < gap)
    by_client = moves.groupBy(
        "ip", F.col("hit.template").alias("from_template"), F.col("next.template").alias("to_template")
    ).agg(F.count(F.lit(1)).alias("moves"))
    return by_client.groupBy("from_template", "to_template").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("clients")
    )
