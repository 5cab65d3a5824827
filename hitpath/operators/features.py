"""Per-client behaviour records and vectors.

A record combines, per client address: the request count, the visit
figures, hits per status class, total bytes, hits per verb (GET, PUT, POST,
DELETE, case-sensitive) and hits per vocabulary template.

Three grouped aggregates build it, each combined map-side before its
shuffle: counters by ``ip``, hits by ``(ip, epoch)`` for the visits, and hits
by ``(ip, template_id)`` for the template counts. All three end hash
partitioned by ``ip``, so the joins that assemble the record add no shuffle.
Template counts stay in long form until the last step, where each client's
at most ``V`` counts become a dense array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.config import FEATURE_COLUMNS, SESSION_GAP_SECONDS
from hitpath.functions.predicates import status_class
from hitpath.operators.sessions import session_stats, sessionize, sessionize_compat

_VERBS = (("get_count", "GET"), ("put_count", "PUT"), ("post_count", "POST"), ("delete_count", "DELETE"))


def client_counters(hits: DataFrame) -> DataFrame:
    """Request, status-class, byte and verb counts per client."""
    cls = status_class(F.col("status"))
    aggs = [F.count(F.lit(1)).alias("request_count")]
    for i, c in enumerate((100, 200, 300, 400, 500), start=1):
        aggs.append(F.count_if(cls == c).cast("bigint").alias(f"status_{i}xx"))
    aggs.append(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
    for name, verb in _VERBS:
        aggs.append(F.count_if(F.col("verb") == verb).cast("bigint").alias(name))
    return hits.groupBy("ip").agg(*aggs)


def template_counts_long(hits: DataFrame) -> DataFrame:
    """Hits per ``(ip, template_id)``; rows without a template id are left out."""
    return (
        hits.where(F.col("template_id").isNotNull())
        .groupBy("ip", "template_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def dense_template_counts(long: DataFrame, vocabulary_size: int) -> DataFrame:
    """Each client's template counts as a dense array of ``vocabulary_size`` entries.

    An id outside ``0 .. vocabulary_size - 1`` is an error: the vocabulary has
    gaps and must be renumbered, or counts would be lost.
    """
    known = F.when(F.col("template_id").between(0, vocabulary_size - 1), F.col("template_id")).otherwise(
        F.raise_error(F.concat(F.lit("no place in the vector for template id "), F.col("template_id"))).cast("int")
    )
    per_ip = long.groupBy("ip").agg(
        F.map_from_entries(F.collect_list(F.struct(known.alias("template_id"), "hits"))).alias("_m")
    )
    if vocabulary_size == 0:
        dense = F.array().cast("array<bigint>")
    else:
        ids = F.sequence(F.lit(0), F.lit(vocabulary_size - 1))
        dense = F.transform(ids, lambda i: F.coalesce(F.col("_m")[i], F.lit(0)).cast("bigint"))
    return per_ip.select("ip", dense.alias("template_counts"))


def client_features(
    hits: DataFrame,
    vocabulary_size: int,
    compat: bool = False,
    gap: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """One behaviour record per client with hits (columns of ``FEATURE_COLUMNS``).

    ``hits`` carries ``ip, epoch, verb, template_id, status, bytes``.
    ``compat=True`` uses the legacy visit rule.
    """
    sessions = (sessionize_compat if compat else sessionize)(hits, gap)
    stats = session_stats(sessions)
    counters = client_counters(hits)
    dense = dense_template_counts(template_counts_long(hits), vocabulary_size)
    empty = F.array_repeat(F.lit(0).cast("bigint"), F.lit(vocabulary_size))
    rec = (
        counters.join(stats, "ip", "left")
        .join(dense, "ip", "left")
        .withColumn("template_counts", F.coalesce(F.col("template_counts"), empty))
    )
    fill = {"session_count": 0, "session_seconds": 0, "session_pace_sum": 0.0}
    return rec.fillna(fill).select("ip", *FEATURE_COLUMNS, "template_counts")


def feature_vector(records: DataFrame) -> Column:
    """The behaviour vector of a record: the 14 counters, then the template counts."""
    fixed = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return F.concat(fixed, F.transform(F.col("template_counts"), lambda x: x.cast("double")))


def client_vectors(records: DataFrame) -> DataFrame:
    """``ip, vector``: records laid out as behaviour vectors."""
    return records.select("ip", feature_vector(records).alias("vector"))
