"""Dense 0-based numbering of distinct keys in ascending order, at scale.

A window ``row_number().over(Window.orderBy(key))`` with no partitioning
moves every key into one task. That is fine for a few hundred thousand keys
(template vocabularies), and this module does exactly that below
``single_task_limit`` keys. Beyond it, the keys are cut into ordered
buckets at split points taken from a seeded sample (so buckets stay
balanced even when keys crowd into one prefix), each key is numbered
within its bucket by a window partitioned by bucket, and each bucket's
offset comes from the bucket sizes, one small row per bucket. At most
``MAX_BUCKETS`` buckets are used, so the sample that reaches the driver
(64 keys per bucket) and the bucketing expression stay bounded; beyond
about 800 million keys a bucket simply holds more than 200,000 keys and
its window sorts them with spilling.

Every step is deterministic, so a stage that Spark re-runs after losing an
executor produces the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SINGLE_TASK_LIMIT = 200_000
MAX_BUCKETS = 4096
_SAMPLE_PER_BUCKET = 64
_SEED = 17


def _bucket_of(key: Column, splits: list, lo: int = 0, hi: int | None = None) -> Column:
    """Index of the bucket of ``key``: the number of split points <= key.

    Written as a balanced tree of comparisons, so it costs about
    log2(buckets) comparisons and stays inside generated code.
    """
    if hi is None:
        hi = len(splits)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < F.lit(splits[mid]), _bucket_of(key, splits, lo, mid)).otherwise(
        _bucket_of(key, splits, mid + 1, hi)
    )


def number_in_order(
    keys: DataFrame,
    key: str,
    name: str,
    single_task_limit: int = SINGLE_TASK_LIMIT,
) -> DataFrame:
    """Add ``name``: the 0-based rank of ``key`` in ascending (binary) order.

    ``keys`` must hold each key once. Ranks run from 0 to N-1 with no gaps.
    """
    n = keys.count()
    if n <= single_task_limit:
        return keys.withColumn(name, F.row_number().over(Window.orderBy(key)) - 1)

    buckets = min(MAX_BUCKETS, -(-n // single_task_limit) * 2)
    fraction = min(1.0, buckets * _SAMPLE_PER_BUCKET / n)
    sample = sorted(
        r[0] for r in keys.select(key).sample(False, fraction, _SEED).collect()
    )
    step = max(1, len(sample) // buckets)
    splits = sorted(set(sample[step::step]))
    bucketed = keys.withColumn("_bucket", _bucket_of(F.col(key), splits))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return (
        bucketed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )
