"""Per-position statistics, absolute z-scores and equal-width histograms.

Statistics are one distributed aggregate: vectors are exploded to
``(pos, value)`` and grouped by position, which Spark combines map-side, so
each task sends one partial row per position. As with a fitted scaler, the
W means and deviations (W numbers, the vector width) then come to the
driver and are applied to every vector as constant arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_stats(vectors: DataFrame) -> DataFrame:
    """Per position: ``pos, total, n, stddev`` (population standard deviation)."""
    return (
        vectors.select(F.posexplode("vector").alias("pos", "x"))
        .groupBy("pos")
        .agg(
            F.sum("x").alias("total"),
            F.count("x").alias("n"),
            F.stddev_pop("x").alias("stddev"),
        )
        .select(F.col("pos").cast("int").alias("pos"), "total", "n", "stddev")
    )


def fitted_scale(stats: DataFrame) -> list[tuple[float, float]]:
    """``(mean, stddev)`` per position, in position order."""
    rows = stats.select("pos", "total", "n", "stddev").orderBy("pos").collect()
    out = []
    for r in rows:
        n = r["n"] or 0
        mean = (r["total"] / n) if n else 0.0
        std = r["stddev"] if (n and r["stddev"] is not None) else 0.0
        out.append((float(mean), float(std)))
    return out


def normalize_vectors(vectors: DataFrame, stats: DataFrame) -> DataFrame:
    """``|x - mean| / stddev`` per position, or 0 where the deviation is 0."""
    scale = fitted_scale(stats)
    consts = F.array(
        *[F.struct(F.lit(m).alias("mean"), F.lit(s).alias("stddev")) for m, s in scale]
    )
    scaled = F.zip_with(
        F.col("vector"),
        consts,
        lambda x, st: F.when(
            st["stddev"] > 0, F.abs(x - st["mean"]) / st["stddev"]
        ).otherwise(F.lit(0.0)),
    )
    return vectors.select("ip", scaled.alias("vector"))


def histogram(values: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Equal-width bins of ``value_col``: ``bin, lower, upper, clients``.

    ``lo`` and ``hi`` are the minimum and maximum; a value falls in bin
    ``floor((x - lo) / w) + 1`` with ``w = (hi - lo) / bins``, the maximum in
    the last bin, and every value in bin 1 when ``lo = hi``. Empty bins are
    listed with a count of 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = values.sparkSession
    x = F.col(value_col).cast("double")
    bounds = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = (
        values.where(x.isNotNull())
        .select(idx.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width)
    upper = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            lower.alias("lower"),
            upper.alias("upper"),
            F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients"),
        )
        .orderBy("bin")
    )
