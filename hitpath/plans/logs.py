"""Jobs that parse, de-duplicate and filter the shipped access log.

Every job reads ``access_lines`` from ``tables_dir`` and counts each
physical line (server, file, byte_offset) once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import DEFAULT_UNWANTED_WORDS, DEFAULT_WANTED_WORDS
from hitpath.operators import filters, parsing
from hitpath.plans.tables import KEY, access_lines, kept_lines, parsed_records
from hitpath.runtime import new_run_dir
from hitpath.sources.access_log import dedupe_physical
from hitpath.sources.sinks import write_lines, write_number, write_parquet_counted
from hitpath.plans import sql_parts as _q

RECORD_OUTPUT = (
    "server", "file", "byte_offset", "ip", "remote_user", "time_local", "request",
    "verb", "url", "protocol", "status", "bytes", "referer", "user_agent",
)


def dedupe_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per physical line, unchanged, whether or not it parses."""
    return dedupe_physical(access_lines(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight grammar fields and the split request of every parsed physical line."""
    return parsed_records(spark, tables_dir).select(*RECORD_OUTPUT)


def unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines the grammar rejects, verbatim, with their position."""
    lines = access_lines(spark, tables_dir).select(*KEY, "line")
    return dedupe_physical(parsing.unparsed_lines(lines))


def ip_url_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``server, file, byte_offset, ip, url`` of every parsed physical line."""
    return parsed_records(spark, tables_dir, ["ip", "url"])


def parse_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of each parsed line's time, honouring its UTC offset."""
    rec = parsed_records(spark, tables_dir, ["time_local"])
    return parsing.with_epoch(rec).select(*KEY, "time_local", F.col("epoch").cast("bigint"))


def parse_log_time_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of the wall time read as UTC (the offset is ignored)."""
    rec = parsed_records(spark, tables_dir, ["time_local"])
    return parsing.with_epoch(rec, compat=True).select(
        *KEY, "time_local", F.col("epoch").cast("bigint")
    )


def filter_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines, parsed or not, that do not contain ``bot``."""
    lines = access_lines(spark, tables_dir).select(*KEY, "line")
    return dedupe_physical(filters.filter_bots(lines))


def filter_static_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines, parsed or not, that mention no static-asset extension."""
    lines = access_lines(spark, tables_dir).select(*KEY, "line")
    return dedupe_physical(filters.filter_static_assets(lines))


def filter_wanted_words(
    spark: SparkSession, tables_dir: str, words: Iterable[str] = DEFAULT_WANTED_WORDS
) -> DataFrame:
    """Parsed physical lines whose request mentions one of ``words``."""
    rec = parsing.parse_access_log(access_lines(spark, tables_dir).select(*KEY, "line"))
    return dedupe_physical(filters.filter_wanted_words(rec, words).select(*KEY, "line"))


def filter_unwanted_words(
    spark: SparkSession, tables_dir: str, words: Iterable[str] = DEFAULT_UNWANTED_WORDS
) -> DataFrame:
    """Parsed physical lines whose request mentions none of ``words``."""
    rec = parsing.parse_access_log(access_lines(spark, tables_dir).select(*KEY, "line"))
    return dedupe_physical(filters.filter_unwanted_words(rec, words).select(*KEY, "line"))


def write_filter_stage(kept: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write the kept rows, the verbatim lines and their count under ``out_dir``.

    Layout: ``kept/`` (Parquet with positions), ``filter-urls/`` (the lines
    as text) and ``filter-total-urls.txt/`` (the count). The count is taken
    while the Parquet is written; the text is written from that Parquet.
    """
    table, n = write_parquet_counted(kept, os.path.join(out_dir, "kept"))
    write_lines(table, "line", os.path.join(out_dir, "filter-urls"))
    write_number(kept.sparkSession, n, os.path.join(out_dir, "filter-total-urls.txt"))
    return table, n


def filter_raw_log(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
) -> DataFrame:
    """The filter stage: human requests with a wanted word and no unwanted one.

    Writes the kept lines verbatim and their count, and returns the kept
    rows (``server, file, byte_offset, line``).
    """
    out = new_run_dir(spark, out_dir, "filter_raw_log")
    table, _ = write_filter_stage(kept_lines(spark, tables_dir, wanted, unwanted), out)
    return table


def filter_log_without_assets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
) -> DataFrame:
    """The filter stage with the static-asset filter switched on."""
    out = new_run_dir(spark, out_dir, "filter_log_without_assets")
    kept = kept_lines(spark, tables_dir, wanted, unwanted, static_assets=True)
    table, _ = write_filter_stage(kept, out)
    return table


# SQL (DuckDB) stating each job's result; see ``sql_parts``.

DEDUPE_ACCESS_LINES_SQL = "SELECT DISTINCT server, file, byte_offset, shipped_at, line FROM access_lines"

PARSE_ACCESS_LOG_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + """
SELECT server, file, byte_offset, ip, remote_user, time_local, request, verb, url, protocol,
       status, bytes, referer, user_agent FROM records"""

UNPARSED_LINES_SQL = _q.with_ctes(_q.LINES) + f"""
SELECT server, file, byte_offset, line FROM lines WHERE NOT regexp_matches(line, '{_q.LINE_RE}')"""

IP_URL_PAIRS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + "SELECT server, file, byte_offset, ip, url FROM records"

PARSE_LOG_TIME_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + f"""
SELECT server, file, byte_offset, time_local, {_q.epoch_utc_sql('time_local')} AS epoch FROM records"""

PARSE_LOG_TIME_COMPAT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + f"""
SELECT server, file, byte_offset, time_local, {_q.epoch_wall_sql('time_local')} AS epoch FROM records"""

FILTER_BOTS_SQL = _q.with_ctes(_q.LINES) + """
SELECT server, file, byte_offset, line FROM lines WHERE NOT contains(line, 'bot')"""

_ASSET_TEST = " OR ".join(
    f"contains(line, '{m}')"
    for m in (".png", ".jpg", ".woff", ".js", ".ico", ".css", ".gif", ".ttf", ".json", ".eot",
              ".txt", ".php", "/settings/logo")
)

FILTER_STATIC_ASSETS_SQL = _q.with_ctes(_q.LINES) + f"""
SELECT server, file, byte_offset, line FROM lines WHERE NOT ({_ASSET_TEST})"""

FILTER_WANTED_WORDS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + """
SELECT server, file, byte_offset, line FROM records WHERE contains(lower(request), 'product')"""

FILTER_UNWANTED_WORDS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + """
SELECT server, file, byte_offset, line FROM records
WHERE NOT (contains(lower(request), 'image') OR contains(lower(request), 'filter')
           OR contains(lower(request), 'search') OR contains(lower(request), 'rss')
           OR contains(lower(request), 'browse') OR contains(lower(request), 'site'))"""

FILTER_RAW_LOG_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT) + "SELECT server, file, byte_offset, line FROM kept"

FILTER_LOG_WITHOUT_ASSETS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT) + f"""
SELECT server, file, byte_offset, line FROM kept WHERE NOT ({_ASSET_TEST})"""
