"""Parsing access-log lines into typed columns.

All operators keep whatever other columns the input carries (such as the
physical position of a line), so they compose with de-duplication and with
plain-text inputs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.functions.grammar import (
    LINE_FIELDS,
    decimal_int,
    joined_fields,
    line_fields,
    matches_grammar,
    request_parts,
    split_fields,
)
from hitpath.functions.logtime import epoch_utc, epoch_wall

RECORD_COLUMNS = (
    "ip", "remote_user", "time_local", "request", "verb", "url", "protocol",
    "status", "bytes", "referer", "user_agent",
)


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that fit the grammar, with their eight fields and the request split.

    Lines that do not fit give no row (see :func:`unparsed_lines`). Values
    are verbatim strings; the request is split into ``verb``, ``url`` and
    ``protocol`` (three empty strings unless it has exactly three tokens).
    """
    return with_log_fields(lines.where(matches_grammar(F.col(line_col))), line_col)


def with_log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the fields to lines that all fit the grammar; a null line has null fields."""
    return _with_named_fields(lines.withColumn("_f", line_fields(F.col(line_col))))


def with_fields_where_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the fields to all lines; those of a line that does not fit the grammar are null.

    The pattern runs once for each line, both to test it and to take its fields.
    """
    fits = F.length("_joined") < F.length(line_col)
    joined = lines.withColumn("_joined", joined_fields(F.col(line_col)))
    return _with_named_fields(joined.withColumn("_f", F.when(fits, split_fields(F.col("_joined")))).drop("_joined"))


def _with_named_fields(lines: DataFrame) -> DataFrame:
    """Replace the array ``_f`` of a line's groups by named columns, and split the request."""
    names = (*LINE_FIELDS[1:], LINE_FIELDS[0])
    parsed = lines.select("*", *[F.get("_f", F.lit(i)).alias(name) for i, name in enumerate(names)]).drop("_f")
    parts = request_parts(F.col("request"))
    parsed = parsed.withColumns({name: parts[i] for i, name in enumerate(("verb", "url", "protocol"))})
    others = [c for c in lines.columns if c not in (*RECORD_COLUMNS, "_f")]
    return parsed.select(*others, *RECORD_COLUMNS)


def unparsed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not fit the grammar, verbatim, with their other columns."""
    line = F.col(line_col)
    return lines.where(line.isNull() | ~matches_grammar(line))


def with_epoch(records: DataFrame, compat: bool = False, name: str = "epoch") -> DataFrame:
    """Add epoch seconds of ``time_local``.

    By default the UTC offset is honoured; with ``compat=True`` the wall
    time is read as UTC, as the legacy feature stage did.
    """
    expr = epoch_wall if compat else epoch_utc
    return records.withColumn(name, expr(F.col("time_local")))


def with_numeric_status_bytes(records: DataFrame) -> DataFrame:
    """Replace the ``status`` and ``bytes`` tokens by integers (NULL when not one)."""
    return records.withColumn("status", decimal_int(F.col("status"), "int")).withColumn(
        "bytes", decimal_int(F.col("bytes"), "bigint")
    )
