"""Reports on the shipped lines themselves: what was dropped, what came late, what never came."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import BOT_MARKER
from hitpath.functions.grammar import LINE_PATTERN
from hitpath.operators import intervals
from hitpath.operators.parsing import parse_access_log, with_epoch
from hitpath.plans import sql_parts as _q
from hitpath.plans.tables import KEY, access_lines
from hitpath.runtime import new_run_dir
from hitpath.sources.access_log import dedupe_physical
from hitpath.sources.sinks import write_parquet

#: A product's name in a user agent stands before a slash and a version.
PRODUCT = r"(?<![A-Za-z0-9._-])(?!Mozilla/[0-9])([A-Za-z0-9._-]++)(?=/[0-9])"
LATE_SECONDS = 86_400


def crawler_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the bot test drops, by the first product that their user agent names.

    ``Mozilla`` says nothing and is passed over. The product is empty where no other is
    named or the line does not parse.
    """
    lines = access_lines(spark, tables_dir).select(*KEY, "line").where(F.col("line").contains(BOT_MARKER))
    agent = F.regexp_extract("line", LINE_PATTERN, 8)
    products = dedupe_physical(lines.select(*KEY, F.regexp_extract(agent, PRODUCT, 1).alias("product")))
    return products.groupBy("product").agg(F.count(F.lit(1)).alias("lines"))


def late_lines_report(spark: SparkSession, tables_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Lines shipped more than ``late_seconds`` after they were logged, by server and UTC day.

    Lines without a readable time are left out.
    """
    lines = access_lines(spark, tables_dir).select(*KEY, "line", F.unix_micros("shipped_at").alias("shipped"))
    logged = with_epoch(parse_access_log(lines)).where(F.col("epoch").isNotNull())
    late = dedupe_physical(logged.select(*KEY, "epoch", (F.col("shipped") - F.col("epoch") * 1_000_000).alias("delay")))
    return late.where(F.col("delay") > late_seconds * 1_000_000).groupBy(
        "server", F.date_from_unix_date(F.floor(F.col("epoch") / 86_400).cast("int")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def log_file_completeness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, last known byte and missing stretches of every server's log files.

    Each missing stretch is written with its first byte and length (``missing/``), so
    that it can be shipped again.
    """
    out = new_run_dir(spark, out_dir, "log_file_completeness")
    lines = access_lines(spark, tables_dir).select(*KEY, intervals.bytes_of(F.col("line")).alias("size"))
    covered = intervals.with_gap_before(intervals.stretches(dedupe_physical(lines)))
    covered = write_parquet(covered, os.path.join(out, "covered"))
    first = (F.col("start") - F.col("missing")).alias("first_byte")
    missing = covered.where("missing > 0").select("server", "file", first, F.col("missing").alias("length"))
    write_parquet(missing, os.path.join(out, "missing"))
    return covered.groupBy("server", "file").agg(
        F.sum("lines").alias("lines"),
        F.max("end").alias("end_offset"),
        F.sum("missing").alias("missing_bytes"),
        F.count_if(F.col("missing") > 0).alias("gaps"),
    )


# SQL (DuckDB) stating each job's result; see ``sql_parts``.

CRAWLER_TRAFFIC_REPORT_SQL = _q.with_ctes(_q.LINES) + f""",
agents AS (
  SELECT regexp_extract(line, '{_q.LINE_RE}', 8) AS agent FROM lines WHERE contains(line, 'bot')
),
products AS (
  SELECT list_filter(
           list_transform(
             list_filter(
               list_zip(string_split_regex(agent, '[^A-Za-z0-9._-]'),
                        list_concat(regexp_extract_all(agent, '[^A-Za-z0-9._-]'), ['']),
                        list_concat(string_split_regex(agent, '[^A-Za-z0-9._-]')[2:], [''])),
               lambda z: z[1] <> '' AND z[2] = '/' AND regexp_matches(z[3], '^[0-9]')),
             lambda z: z[1]),
           lambda name: name <> 'Mozilla') AS names
  FROM agents
)
SELECT coalesce(names[1], '') AS product, CAST(count(*) AS BIGINT) AS lines FROM products GROUP BY 1"""

LATE_LINES_REPORT_SQL = "WITH shipped AS (SELECT DISTINCT * FROM access_lines), " + _q.with_ctes(
    _q.LINES, _q.RECORDS
)[len("WITH "):] + f""",
delays AS (
  SELECT r.server, {_q.epoch_utc_sql('r.time_local')} AS epoch, epoch_us(s.shipped_at) AS shipped
  FROM records r JOIN shipped s USING (server, file, byte_offset)
)
SELECT server, CAST(make_timestamp(epoch * 1000000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(max((shipped - epoch * 1000000) // 1000000) AS BIGINT) AS max_delay_seconds
FROM delays WHERE shipped - epoch * 1000000 > 86400000000
GROUP BY 1, 2"""

LOG_FILE_COMPLETENESS_SQL = _q.with_ctes(_q.LINES) + """,
spans AS (
  SELECT server, file, byte_offset AS first, byte_offset + strlen(line) + 1 AS past FROM lines
),
gaps AS (
  SELECT *, greatest(first - coalesce(max(past) OVER (
           PARTITION BY server, file ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS missing
  FROM spans
)
SELECT server, file, CAST(count(*) AS BIGINT) AS lines, CAST(max(past) AS BIGINT) AS end_offset,
       CAST(sum(missing) AS BIGINT) AS missing_bytes, CAST(count_if(missing > 0) AS BIGINT) AS gaps
FROM gaps GROUP BY server, file"""
