"""Loading the input tables and the derived frames that most jobs share.

A folder of tables holds ``access_lines.parquet`` (shipped log lines),
``known_templates.parquet`` (an earlier vocabulary file, one ``line`` per
row) and ``feature_lines.parquet`` (exported behaviour vectors, one ``line``
per row).

Derived frames do their per-line work (parsing, filtering, projection)
before removing the shipper's copies, so that the de-duplication shuffle
moves only surviving rows and only the columns still needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import DEFAULT_UNWANTED_WORDS, DEFAULT_WANTED_WORDS, LINE_KEY
from hitpath.operators.filters import filter_log
from hitpath.operators.parsing import (
    RECORD_COLUMNS,
    parse_access_log,
    with_epoch,
    with_numeric_status_bytes,
)
from hitpath.operators.vocabulary import build_vocabulary, encode_templates, with_template
from hitpath.runtime import new_run_dir
from hitpath.sources.access_log import (
    dedupe_physical,
    read_access_lines,
    read_line_table,
    spread_by_line,
    table_path,
)
from hitpath.sources.sinks import write_parquet
from hitpath.sources.vector_lines import classify_vector_lines, parse_vocabulary_lines

KEY = list(LINE_KEY)


def access_lines(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Shipped lines, spread over the cores when the files split too coarsely.

    ``where`` filters the rows as they are read (so a ``shipped_at`` range
    prunes the Parquet scan), before they are spread.
    """
    rows = read_access_lines(spark, table_path(tables_dir, "access_lines"))
    if where is not None:
        return spread_by_line(rows.where(where), always=True)
    return spread_by_line(rows)


def known_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "known_templates"))


def feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "feature_lines"))


# Record fields that typed hits and the vocabulary read.
HIT_FIELDS = ("ip", "time_local", "verb", "url", "status", "bytes")


def parsed_records(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One parsed record per physical line that fits the grammar.

    Only the line position and ``columns`` (all record fields by default)
    are carried into the de-duplication shuffle.
    """
    parsed = parse_access_log(access_lines(spark, tables_dir).select(*KEY, "line"))
    return dedupe_physical(parsed.select(*KEY, *(columns or RECORD_COLUMNS)))


def kept_lines(
    spark: SparkSession,
    tables_dir: str,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
    static_assets: bool = False,
) -> DataFrame:
    """Raw rows (``server, file, byte_offset, line``) kept by the filter stage."""
    lines = access_lines(spark, tables_dir).select(*KEY, "line")
    return dedupe_physical(filter_log(lines, wanted, unwanted, static_assets))


def kept_records(
    spark: SparkSession,
    tables_dir: str,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
    fields: Iterable[str] = HIT_FIELDS,
) -> DataFrame:
    """Parsed records (position and ``fields``) of the lines the filter stage keeps.

    The filter runs on the raw lines first, so only kept lines are parsed.
    """
    lines = access_lines(spark, tables_dir).select(*KEY, "line")
    kept = parse_access_log(filter_log(lines, wanted, unwanted)).select(*KEY, *fields)
    return dedupe_physical(kept)


def hit_times(spark: SparkSession, tables_dir: str, compat_time: bool = False) -> DataFrame:
    """``ip, epoch`` of every kept record with a valid time: all that visits depend on."""
    kept = kept_records(spark, tables_dir, fields=("ip", "time_local"))
    timed = with_epoch(kept, compat=compat_time).where(F.col("epoch").isNotNull())
    return timed.select("ip", F.col("epoch").cast("bigint").alias("epoch"))


def known_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier run's vocabulary as ``template, template_id``."""
    return parse_vocabulary_lines(known_template_lines(spark, tables_dir))


def classified_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_vector_lines(feature_lines(spark, tables_dir))


def templated_kept(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
) -> DataFrame:
    """Kept records with their URL template, written once to a shared folder.

    Parsing, filtering and generalising URLs are the costly per-line steps;
    the vocabulary and the typed hits are both derived from this table, so
    those steps run once per job.
    """
    out = new_run_dir(spark, out_dir, "kept")
    return write_parquet(with_template(kept_records(spark, tables_dir, wanted, unwanted)), out)


def current_vocabulary(kept: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The vocabulary of the kept records: their templates numbered from 0.

    The distinct templates (one row per template) and the numbered
    vocabulary are written under ``out_dir`` (a fresh shared folder when
    omitted), so that numbering, sizing and every later lookup read the
    small written table.
    """
    spark = kept.sparkSession
    out = new_run_dir(spark, out_dir, "vocabulary")
    templated = kept if "template" in kept.columns else with_template(kept.select("url"))
    templates = write_parquet(templated.select("template").distinct(), os.path.join(out, "templates"))
    return write_parquet(build_vocabulary(templates), os.path.join(out, "vocabulary"))


def typed_hits(
    kept: DataFrame,
    vocabulary: DataFrame,
    compat_time: bool = False,
    miss_id: int | None = None,
) -> DataFrame:
    """Kept records with a non-NULL epoch as typed hits.

    Columns: ``server, file, byte_offset, ip, epoch, verb, template_id,
    status, bytes``.
    """
    rec = with_epoch(kept, compat=compat_time).where(F.col("epoch").isNotNull())
    if "template" not in rec.columns:
        rec = with_template(rec)
    rec = with_numeric_status_bytes(rec)
    rec = encode_templates(rec, vocabulary, miss_id=miss_id)
    return rec.select(
        *KEY,
        "ip",
        F.col("epoch").cast("bigint").alias("epoch"),
        "verb",
        F.col("template_id").cast("int").alias("template_id"),
        "status",
        "bytes",
    )
