"""URL templates and the numbered template vocabulary.

The vocabulary numbers the distinct templates of the filtered log from 0 in
ascending binary (UTF-8 byte) order, which is Spark's string order. Behaviour
vectors index their template counts by these numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.functions.urls import url_template
from hitpath.operators.ranking import number_in_order


def with_template(records: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the ``template`` of each record's URL."""
    return records.withColumn("template", url_template(F.col(url_col)))


def url_templates(records: DataFrame) -> DataFrame:
    """One row per distinct URL with its template.

    Templates are computed after de-duplicating URLs, so each distinct URL
    is generalised once however often it is requested.
    """
    return records.select("url").distinct().withColumn("template", url_template(F.col("url")))


def build_vocabulary(templated: DataFrame) -> DataFrame:
    """Number the distinct templates: ``template string, template_id int``."""
    distinct = templated.select("template").distinct()
    return number_in_order(distinct, "template", "template_id").select(
        "template", F.col("template_id").cast("int").alias("template_id")
    )


def encode_templates(templated: DataFrame, vocabulary: DataFrame, miss_id: int | None = None) -> DataFrame:
    """Look up each row's ``template`` in the vocabulary and add ``template_id``.

    Matching is exact. A template with no entry gets ``miss_id`` (NULL by
    default; the legacy pipeline used 0, which is also a real id).
    The vocabulary is small (one row per template), so Spark broadcasts it
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    out = templated.join(vocabulary.select("template", "template_id"), "template", "left")
    if miss_id is not None:
        out = out.withColumn("template_id", F.coalesce(F.col("template_id"), F.lit(miss_id)))
    return out


def extend_vocabulary(old: DataFrame, templated: DataFrame) -> DataFrame:
    """Merge current templates into an old vocabulary, keeping its ids.

    New templates are numbered after the largest old id (from 0 when the old
    vocabulary is empty) in ascending binary order.
    """
    old = old.select("template", "template_id")
    new = templated.select("template").distinct().join(old, "template", "left_anti")
    base = old.agg(F.coalesce(F.max("template_id") + 1, F.lit(0)).alias("b")).scalar()
    numbered = number_in_order(new, "template", "_rank")
    added = numbered.select(
        "template",
        (base + F.col("_rank")).cast("int").alias("template_id"),
        F.lit(True).alias("is_new"),
    )
    kept = old.select("template", "template_id", F.lit(False).alias("is_new"))
    return kept.unionByName(added)
