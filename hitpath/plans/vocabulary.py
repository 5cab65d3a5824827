"""Jobs on URL templates and the template vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import DEFAULT_UNWANTED_WORDS, DEFAULT_WANTED_WORDS
from hitpath.functions.grammar import decimal_int
from hitpath.functions.predicates import status_class
from hitpath.operators import vocabulary as vocab
from hitpath.operators.features import template_counts_long
from hitpath.plans.tables import (
    KEY,
    current_vocabulary,
    kept_records,
    known_vocabulary,
    parsed_records,
    templated_kept,
    typed_hits,
)
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import write_delimited, write_parquet
from hitpath.plans import sql_parts as _q


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write ``template|index`` lines in id order, as one file."""
    write_delimited(
        vocabulary, ["template", F.col("template_id").cast("string")], "|", path,
        single_file=True, order_by=["template_id"],
    )


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct URL of the parsed log with its template."""
    return vocab.url_templates(parsed_records(spark, tables_dir, ["url"]))


def build_url_vocabulary(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
) -> DataFrame:
    """Number the templates of the filtered log; writes ``template|index`` lines."""
    out = new_run_dir(spark, out_dir, "build_url_vocabulary")
    table = current_vocabulary(kept_records(spark, tables_dir, wanted, unwanted).select("url"), out)
    write_vocabulary(table, os.path.join(out, "know-urls"))
    return table


def load_known_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier run's ``template|index`` file as ``template, template_id``.

    Malformed lines are skipped.
    """
    return known_vocabulary(spark, tables_dir)


def _encoded(spark: SparkSession, tables_dir: str, miss_id: int | None) -> DataFrame:
    kept = vocab.with_template(kept_records(spark, tables_dir).select(*KEY, "url"))
    enc = vocab.encode_templates(kept, known_vocabulary(spark, tables_dir), miss_id=miss_id)
    return enc.select(*KEY, "template", F.col("template_id").cast("int"))


def encode_known_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's template and its id in the earlier vocabulary (NULL if absent)."""
    return _encoded(spark, tables_dir, None)


def encode_known_templates_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`encode_known_templates`, with absent templates given id 0."""
    return _encoded(spark, tables_dir, 0)


def extend_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Old vocabulary plus the current traffic's new templates, numbered after it."""
    out = new_run_dir(spark, out_dir, "extend_vocabulary")
    kept = vocab.with_template(kept_records(spark, tables_dir).select("url"))
    merged = vocab.extend_vocabulary(known_vocabulary(spark, tables_dir), kept)
    table = write_parquet(merged, os.path.join(out, "table"))
    write_vocabulary(table, os.path.join(out, "know-urls"))
    return table


def template_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary template: kept lines with it and their distinct clients."""
    kept = templated_kept(spark, tables_dir)
    per = kept.groupBy("template").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients")
    )
    v = current_vocabulary(kept)
    return v.join(per, "template").select(
        "template_id", "template", F.col("hits").cast("bigint"), F.col("clients").cast("bigint")
    )


def client_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per ``(ip, template_id)`` of the filtered log, in long form."""
    kept = templated_kept(spark, tables_dir)
    hits = typed_hits(kept, current_vocabulary(kept))
    return template_counts_long(hits).select(
        "ip", F.col("template_id").cast("int"), F.col("hits").cast("bigint")
    )


# SQL (DuckDB) stating each job's result; see ``sql_parts``.

URL_TEMPLATES_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.TEMPLATES) + "SELECT url, template FROM templates"

BUILD_URL_VOCABULARY_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY) + """
SELECT template, template_id FROM vocabulary"""

LOAD_KNOWN_TEMPLATES_SQL = _q.with_ctes(_q.KNOWN) + "SELECT template, template_id FROM known"

ENCODE_KNOWN_TEMPLATES_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.KNOWN) + """
SELECT k.server, k.file, k.byte_offset, t.template, kn.template_id
FROM kept k JOIN templates t USING (url) LEFT JOIN known kn ON kn.template = t.template"""

ENCODE_KNOWN_TEMPLATES_COMPAT_SQL = _q.with_ctes(
    _q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.KNOWN
) + """
SELECT k.server, k.file, k.byte_offset, t.template, coalesce(kn.template_id, 0) AS template_id
FROM kept k JOIN templates t USING (url) LEFT JOIN known kn ON kn.template = t.template"""

EXTEND_VOCABULARY_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.KNOWN) + """,
new AS (
  SELECT DISTINCT t.template FROM kept k JOIN templates t USING (url)
  WHERE t.template NOT IN (SELECT template FROM known)
)
SELECT template, template_id, false AS is_new FROM known
UNION ALL
SELECT template,
       CAST((SELECT coalesce(max(template_id) + 1, 0) FROM known)
            + row_number() OVER (ORDER BY template) - 1 AS INTEGER) AS template_id,
       true AS is_new
FROM new"""

TEMPLATE_HIT_COUNTS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY) + """
SELECT v.template_id, v.template, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT k.ip) AS BIGINT) AS clients
FROM kept k JOIN templates t USING (url) JOIN vocabulary v USING (template)
GROUP BY v.template_id, v.template"""

CLIENT_TEMPLATE_COUNTS_SQL = _q.with_ctes(
    _q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY, _q.HITS
) + """
SELECT ip, template_id, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY ip, template_id"""


def status_by_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the filtered log per vocabulary template and status class.

    The class is 100, 200, 300, 400 or 500 (see ``status_class``); a status
    token that is not an integer gives a NULL class, counted in its own row.
    """
    kept = templated_kept(spark, tables_dir)
    v = current_vocabulary(kept)
    cls = status_class(decimal_int(F.col("status"), "int"))
    per = kept.groupBy("template", cls.alias("status_class")).agg(F.count(F.lit(1)).alias("hits"))
    return v.join(per, "template").select(
        "template_id", "template", F.col("status_class").cast("int"), F.col("hits").cast("bigint")
    )


STATUS_BY_TEMPLATE_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY) + f""",
classed AS (
  SELECT t.template, {_q.int_token_sql('k.status', 'INTEGER')} AS s
  FROM kept k JOIN templates t USING (url)
)
SELECT v.template_id, v.template,
       CAST(CASE WHEN s < 200 THEN 100 WHEN s < 300 THEN 200 WHEN s < 400 THEN 300
                 WHEN s < 500 THEN 400 WHEN s >= 500 THEN 500 END AS INTEGER) AS status_class,
       CAST(count(*) AS BIGINT) AS hits
FROM classed c JOIN vocabulary v USING (template)
GROUP BY v.template_id, v.template, status_class"""
