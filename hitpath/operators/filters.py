"""The filter stage: crawler, wanted-word, unwanted-word and asset filters.

The bot and asset tests look at the whole raw line, case-sensitively. The
word tests look at the lower-cased request field (verb, URL and protocol as
written), so they apply to parsed lines only; words are used as given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.config import (
    BOT_MARKER,
    DEFAULT_UNWANTED_WORDS,
    DEFAULT_WANTED_WORDS,
    STATIC_ASSET_MARKERS,
)
from hitpath.functions.grammar import matches_grammar, request_field
from hitpath.functions.predicates import contains_any, mentions_wanted_not_unwanted


def is_human(line: Column) -> Column:
    """The line does not contain the crawler marker ``bot`` (case-sensitive)."""
    return ~line.contains(BOT_MARKER)


def has_no_static_asset(line: Column, markers: Iterable[str] = STATIC_ASSET_MARKERS) -> Column:
    """The line contains none of the static-asset markers (case-sensitive)."""
    return ~contains_any(line, markers)


def request_mentions(request: Column, words: Iterable[str]) -> Column:
    """The lower-cased request contains one of ``words``."""
    return contains_any(F.lower(request), words)


def filter_bots(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines that contain ``bot`` anywhere, parsed or not."""
    return lines.where(is_human(F.col(line_col)))


def filter_static_assets(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines that mention a static-asset extension anywhere, parsed or not."""
    return lines.where(has_no_static_asset(F.col(line_col)))


def filter_wanted_words(records: DataFrame, words: Iterable[str] = DEFAULT_WANTED_WORDS) -> DataFrame:
    """Keep parsed records whose request mentions one of ``words``."""
    return records.where(request_mentions(F.col("request"), words))


def filter_unwanted_words(records: DataFrame, words: Iterable[str] = DEFAULT_UNWANTED_WORDS) -> DataFrame:
    """Drop parsed records whose request mentions any of ``words``."""
    return records.where(~request_mentions(F.col("request"), words))


def may_be_kept(line: Column, wanted: Iterable[str] = DEFAULT_WANTED_WORDS) -> Column:
    """Cheap test that every line kept by the filter stage passes, without the grammar.

    The request is a part of the line, so a wanted word in it is in the line too. Lower
    case can depend on the letters around it outside ASCII, so such words are not tested.
    """
    wanted = list(wanted)
    if not all(w.isascii() for w in wanted):
        return is_human(line)
    found = F.lit(False)
    for word in wanted:
        found = found | F.lower(line).contains(word)
    return is_human(line) & found


def kept_by_filter_stage(
    line: Column,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
    static_assets: bool = False,
) -> Column:
    """Predicate of the filter stage on a raw line.

    Human (no ``bot``), fits the grammar, request mentions a wanted word and
    no unwanted word; with ``static_assets=True`` also no asset marker. The
    cheap substring tests come first, so the grammar only runs on lines that
    survive them, and it runs once: extracting the request group both checks
    the whole line and yields the request.
    """
    wanted, unwanted = list(wanted), list(unwanted)
    request = F.lower(request_field(line))
    cond = is_human(line)
    if static_assets:
        cond = cond & has_no_static_asset(line)
    if not wanted or "" in wanted:
        # A line the grammar rejects extracts an empty request, which holds
        # no non-empty wanted word; only an empty word needs the full check.
        cond = cond & matches_grammar(line)
    return cond & mentions_wanted_not_unwanted(request, wanted, unwanted)


def record_is_kept(
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
    static_assets: bool = False,
    line_col: str = "line",
) -> Column:
    """Filter-stage predicate on an already parsed record (uses its ``request``)."""
    line = F.col(line_col)
    request = F.lower(F.col("request"))
    cond = is_human(line)
    if static_assets:
        cond = cond & has_no_static_asset(line)
    return cond & mentions_wanted_not_unwanted(request, wanted, unwanted)


def filter_log(
    lines: DataFrame,
    wanted: Iterable[str] = DEFAULT_WANTED_WORDS,
    unwanted: Iterable[str] = DEFAULT_UNWANTED_WORDS,
    static_assets: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """Raw lines kept by the filter stage, verbatim, with their other columns."""
    return lines.where(kept_by_filter_stage(F.col(line_col), wanted, unwanted, static_assets))
