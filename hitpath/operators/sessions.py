"""Splitting each client's hits into visits (sessions).

Both rules work on one row per ``(ip, epoch)`` with the number of hits in
that second, built by a grouped aggregate that Spark combines map-side.
Per client the window then holds at most one row per distinct second of the
log, whatever the client's request volume, so a gateway that sends a large
share of all traffic still fits one task.

Corrected rule (default)
    In ascending epoch order, a hit less than ``gap`` seconds after the
    previous hit continues the visit; ``gap`` seconds or more opens the next.

Legacy rule (``compat``)
    A hit ``gap`` seconds or more after the open visit's last hit closes the
    visit and is itself discarded; the next hit opens a new visit whatever
    its own gap. On per-second rows: a second is a *break* when it is
    ``gap`` or more after the previous second. The first hit of a break
    second is discarded exactly when a visit is open before it, and a visit
    is open unless the previous second was discarded and held a single hit.
    So within a run of single-hit breaks the discards alternate, starting
    afresh at an *anchor*: the first second, a second after a non-break, or a
    second after one holding several hits. A second is discarded when it is
    a break an even number of rows after its latest anchor. Visit ids count
    the discards so far; the last visit is *open* when its id equals the
    client's total of discards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.config import SESSION_GAP_SECONDS


def hits_per_second(hits: DataFrame) -> DataFrame:
    """One row per ``(ip, epoch)`` with ``n``, its number of hits."""
    return hits.groupBy("ip", "epoch").agg(F.count(F.lit(1)).alias("n"))


def _ordered():
    return Window.partitionBy("ip").orderBy("epoch")


def _running():
    return _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sessionize(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits by the corrected rule: ``ip, session_id, start_epoch, end_epoch, hits``."""
    sec = hits_per_second(hits)
    prev = F.lag("epoch").over(_ordered())
    opens = F.when(prev.isNull() | (F.col("epoch") - prev >= gap), 1).otherwise(0)
    marked = sec.withColumn("_open", opens).withColumn(
        "session_id", F.sum("_open").over(_running()) - 1
    )
    return marked.groupBy("ip", "session_id").agg(
        F.min("epoch").alias("start_epoch"),
        F.max("epoch").alias("end_epoch"),
        F.sum("n").alias("hits"),
    )


def merge_visits(visits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of all hits behind ``ip, start_epoch, end_epoch, hits`` rows.

    Each row is a visit found in a part of the hits, or a second of them. Rows less than
    ``gap`` seconds apart belong to one visit, whatever parts they come from.
    """
    order = Window.partitionBy("ip").orderBy("start_epoch", "end_epoch")
    reached = F.max("end_epoch").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_epoch") - reached < gap, 0).otherwise(1)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = visits.withColumn("_open", opens).withColumn("session_id", F.sum("_open").over(running) - 1)
    return numbered.groupBy("ip", "session_id").agg(
        F.min("start_epoch").alias("start_epoch"), F.max("end_epoch").alias("end_epoch"), F.sum("hits").alias("hits")
    )


def sessionize_compat(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits by the legacy rule, with ``open``; discarded hits are in none."""
    sec = hits_per_second(hits)
    w = _ordered()
    p1 = F.lag("epoch", 1).over(w)
    p2 = F.lag("epoch", 2).over(w)
    step1 = (
        sec.withColumn("_rn", F.row_number().over(w))
        .withColumn("_brk", p1.isNotNull() & (F.col("epoch") - p1 >= gap))
        .withColumn("_prev_brk", p2.isNotNull() & (p1 - p2 >= gap))
        .withColumn("_prev_n", F.lag("n", 1).over(w))
    )
    anchor = F.col("_prev_n").isNull() | ~F.col("_prev_brk") | (F.col("_prev_n") > 1)
    step2 = step1.withColumn(
        "_anchor_rn", F.max(F.when(anchor, F.col("_rn"))).over(_running())
    ).withColumn(
        "_drop",
        F.when(F.col("_brk") & ((F.col("_rn") - F.col("_anchor_rn")) % 2 == 0), 1).otherwise(0),
    )
    step3 = (
        step2.withColumn("session_id", F.sum("_drop").over(_running()))
        .withColumn("_total_drops", F.sum("_drop").over(Window.partitionBy("ip")))
        .withColumn("_kept", F.col("n") - F.col("_drop"))
        .where(F.col("_kept") > 0)
    )
    return step3.groupBy("ip", "session_id").agg(
        F.min("epoch").alias("start_epoch"),
        F.max("epoch").alias("end_epoch"),
        F.sum("_kept").alias("hits"),
        (F.col("session_id") == F.first("_total_drops")).alias("open"),
    ).select(
        "ip",
        F.col("session_id").cast("bigint").alias("session_id"),
        "start_epoch",
        "end_epoch",
        F.col("hits").cast("bigint").alias("hits"),
        "open",
    )


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per client: ``session_count, session_seconds, session_pace_sum``.

    The pace of a visit is its duration divided by its hits in floating
    point. For visits of the legacy rule (which carry ``open``), a closed
    visit's pace uses integer division, as the legacy pipeline did.
    """
    duration = F.col("end_epoch") - F.col("start_epoch")
    if "open" in sessions.columns:
        pace = F.when(F.col("open"), duration / F.col("hits")).otherwise(
            F.expr("(end_epoch - start_epoch) div hits").cast("double")
        )
    else:
        pace = duration / F.col("hits")
    return sessions.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        F.sum(duration).cast("bigint").alias("session_seconds"),
        F.sum(pace).cast("double").alias("session_pace_sum"),
    )
