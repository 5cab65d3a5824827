"""Traffic reports over parsed records.

Each report takes parsed records that are already de-duplicated (one row
per physical line) and returns a DataFrame. Counting reports use ordinary
grouped aggregates, which Spark combines map-side before the shuffle, so a
hot URL or client costs one partial row per task rather than one row per
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.config import EXTENSION_TAIL_CHARS
from hitpath.functions.urls import tail_extension, tail_has_extension, url_tail


def distinct_ips(records: DataFrame) -> DataFrame:
    """The distinct client addresses, compared as exact strings."""
    return records.select("ip").distinct()


def distinct_urls(records: DataFrame) -> DataFrame:
    """The distinct raw URLs, the empty URL of malformed requests included."""
    return records.select("url").distinct()


def url_counts(records: DataFrame) -> DataFrame:
    """Requests per raw URL, most requested first, then URL ascending."""
    return (
        records.groupBy("url")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), F.asc("url"))
    )


def url_extensions(records: DataFrame, chars: int = EXTENSION_TAIL_CHARS) -> DataFrame:
    """Each request's URL tail and extension; URLs whose tail has no dot give no row."""
    others = [c for c in records.columns if c not in ("url",)]
    tail = url_tail(F.col("url"), chars)
    return (
        records.select(*others, tail.alias("url_tail"))
        .where(tail_has_extension(F.col("url_tail")))
        .withColumn("extension", tail_extension(F.col("url_tail")))
    )


def extension_counts(extensions: DataFrame) -> DataFrame:
    """Requests per extension, most frequent first, then extension ascending."""
    return (
        extensions.groupBy("extension")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), F.asc("extension"))
    )


def urls_by_ip(records: DataFrame) -> DataFrame:
    """Each client's URLs, one entry per request, sorted ascending.

    Requests are first counted per ``(ip, url)`` (combined map-side and
    spread over the shuffle by URL), so a busy client's group holds one entry
    per distinct URL; the repeats are expanded only in the output row. The
    flat ``(ip, url)`` projection is the alternative for clients whose list
    is too long for one row.
    """
    runs = records.groupBy("ip", "url").agg(F.count(F.lit(1)).alias("n"))
    return runs.groupBy("ip").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("url", "n"))),
                lambda r: F.array_repeat(r["url"], r["n"].cast("int")),
            )
        ).alias("urls")
    )


def log_totals(records: DataFrame, kept_col: str = "kept") -> DataFrame:
    """Kept-line count and exact distinct IP and URL counts, as one row.

    ``records`` are the parsed physical lines with a boolean column telling
    whether the filter stage keeps each one; all three counts come from one
    aggregate over them.
    """
    return records.agg(
        F.count_if(F.col(kept_col)).cast("bigint").alias("kept_lines"),
        F.count_distinct("ip").cast("bigint").alias("distinct_ips"),
        F.count_distinct("url").cast("bigint").alias("distinct_urls"),
    )
