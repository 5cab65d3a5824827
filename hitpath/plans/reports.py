"""Traffic reports over the whole unfiltered log.

Each report reads ``access_lines`` from ``tables_dir``, parses every line,
removes the shipper's copies and reports on the parsed physical lines.
Reports that the legacy pipeline saved are written under ``out_dir``
(a fresh folder under the shared checkpoint folder when omitted) and
returned as DataFrames over what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import EXTENSION_TAIL_CHARS
from hitpath.operators import reports
from hitpath.operators.filters import record_is_kept
from hitpath.functions.grammar import decimal_int
from hitpath.operators.parsing import parse_access_log, with_epoch
from hitpath.plans.tables import KEY, access_lines, parsed_records
from hitpath.sources.access_log import dedupe_physical
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import write_lines, write_number, write_parquet, write_parquet_counted
from hitpath.plans import sql_parts as _q


def url_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests per raw URL, most requested first; written as ``url,requests`` CSV."""
    out = new_run_dir(spark, out_dir, "url_count_report")
    counts = reports.url_counts(parsed_records(spark, tables_dir, ["url"]))
    table = write_parquet(counts, os.path.join(out, "table"))
    table.orderBy(F.desc("requests"), F.asc("url")).write.csv(os.path.join(out, "count-urls"))
    return table.orderBy(F.desc("requests"), F.asc("url"))


def url_extensions(
    spark: SparkSession, tables_dir: str, chars: int = EXTENSION_TAIL_CHARS
) -> DataFrame:
    """Each parsed request's URL tail and extension (tails without a dot give no row)."""
    rec = parsed_records(spark, tables_dir, ["url"])
    return reports.url_extensions(rec, chars).select(*KEY, "url_tail", "extension")


def extension_count_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    chars: int = EXTENSION_TAIL_CHARS,
) -> DataFrame:
    """Requests per extension, most frequent first.

    Writes the per-request ``url_tail, extension`` side output, then the
    ``extension, requests`` pairs, both as CSV.
    """
    out = new_run_dir(spark, out_dir, "extension_count_report")
    ext = write_parquet(url_extensions(spark, tables_dir, chars), os.path.join(out, "extensions"))
    ext.select("url_tail", "extension").write.csv(os.path.join(out, "url-extensions"))
    counts = write_parquet(reports.extension_counts(ext), os.path.join(out, "table"))
    ordered = counts.orderBy(F.desc("requests"), F.asc("extension"))
    ordered.write.csv(os.path.join(out, "count-extensions"))
    return ordered


def unique_ips_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct client addresses; writes the list and their number."""
    out = new_run_dir(spark, out_dir, "unique_ips_report")
    ips = reports.distinct_ips(parsed_records(spark, tables_dir, ["ip"]))
    table, n = write_parquet_counted(ips, os.path.join(out, "table"))
    write_lines(table, "ip", os.path.join(out, "unique-ips"))
    write_number(spark, n, os.path.join(out, "total-ips.txt"))
    return table


def unique_urls_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct raw URLs, the empty one included; writes the list and their number."""
    out = new_run_dir(spark, out_dir, "unique_urls_report")
    urls = reports.distinct_urls(parsed_records(spark, tables_dir, ["url"]))
    table, n = write_parquet_counted(urls, os.path.join(out, "table"))
    table.write.csv(os.path.join(out, "unique-urls"))
    write_number(spark, n, os.path.join(out, "total-urls.txt"))
    return table


def urls_by_ip_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each client's URLs, repeats kept, sorted; written as one JSON line per client."""
    out = new_run_dir(spark, out_dir, "urls_by_ip_report")
    lists = reports.urls_by_ip(parsed_records(spark, tables_dir, ["ip", "url"]))
    table = write_parquet(lists, os.path.join(out, "table"))
    table.write.json(os.path.join(out, "ip-urls"))
    return table


def log_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept lines, distinct addresses and distinct URLs; each count to its own file."""
    out = new_run_dir(spark, out_dir, "log_totals")
    parsed = parse_access_log(access_lines(spark, tables_dir).select(*KEY, "line"))
    rec = dedupe_physical(parsed.select(*KEY, "ip", "url", record_is_kept().alias("kept")))
    row = reports.log_totals(rec).first()
    for name, file_name in (
        ("kept_lines", "filter-total-urls.txt"),
        ("distinct_ips", "total-ips.txt"),
        ("distinct_urls", "total-urls.txt"),
    ):
        write_number(spark, int(row[name]), os.path.join(out, file_name))
    return spark.createDataFrame(
        [(int(row["kept_lines"]), int(row["distinct_ips"]), int(row["distinct_urls"]))],
        "kept_lines bigint, distinct_ips bigint, distinct_urls bigint",
    )


# SQL (DuckDB) stating each report; see ``sql_parts``.

URL_COUNT_REPORT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + """
SELECT url, CAST(count(*) AS BIGINT) AS requests FROM records GROUP BY url ORDER BY requests DESC, url"""

_EXTENSIONS = """ext AS (
  SELECT server, file, byte_offset, tail AS url_tail,
         regexp_extract(CASE WHEN dot = 1 THEN tail ELSE substr(tail, dot + 1) END, '^[^&?]*') AS extension
  FROM (SELECT server, file, byte_offset, tail,
               length(tail) - strpos(reverse(tail), '.') + 1 AS dot
        FROM (SELECT server, file, byte_offset, right(url, 30) AS tail FROM records))
  WHERE contains(tail, '.')
)"""

URL_EXTENSIONS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _EXTENSIONS) + """
SELECT server, file, byte_offset, url_tail, extension FROM ext"""

EXTENSION_COUNT_REPORT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _EXTENSIONS) + """
SELECT extension, CAST(count(*) AS BIGINT) AS requests FROM ext GROUP BY extension
ORDER BY requests DESC, extension"""

UNIQUE_IPS_REPORT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + "SELECT DISTINCT ip FROM records"

UNIQUE_URLS_REPORT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + "SELECT DISTINCT url FROM records"

URLS_BY_IP_REPORT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + """
SELECT ip, list_sort(list(url)) AS urls FROM records GROUP BY ip"""

LOG_TOTALS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM kept) AS kept_lines,
       CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM records"""


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct clients and bytes per server and UTC hour of the parsed log.

    Lines whose time does not parse are left out. The distinct-client count
    is exact: Spark first groups by ``(server, hour, ip)``, so a busy client
    adds one row per hour and server rather than one per request.
    """
    rec = with_epoch(parsed_records(spark, tables_dir, ["ip", "time_local", "bytes"]))
    rec = rec.withColumn("bytes", decimal_int(F.col("bytes"), "bigint"))
    hour = F.timestamp_seconds(F.col("epoch") - F.pmod(F.col("epoch"), F.lit(3600)))
    return (
        rec.where(F.col("epoch").isNotNull())
        .groupBy("server", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("clients"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .select("server", "hour", F.col("requests").cast("bigint"), F.col("clients").cast("bigint"), "bytes")
    )


HOURLY_TRAFFIC_SQL = _q.with_ctes(_q.LINES, _q.RECORDS) + f""",
timed AS (
  SELECT server, ip, {_q.epoch_utc_sql('time_local')} AS epoch, {_q.int_token_sql('bytes', 'BIGINT')} AS b
  FROM records
)
SELECT server, make_timestamp((epoch - epoch % 3600) * 1000000) AS hour,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes
FROM timed WHERE epoch IS NOT NULL
GROUP BY server, hour"""
