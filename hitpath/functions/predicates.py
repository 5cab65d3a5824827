"""Substring predicates used by the filter stage and the behaviour counters."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _alternation(words: Iterable[str]) -> str:
    return "|".join(re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", w) for w in words)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a plain substring.

    One regex alternation is evaluated instead of one ``contains`` per word,
    so that an input column computed by an expensive expression is evaluated
    once. An empty word list matches nothing; an empty word matches all.
    """
    words = list(words)
    if not words:
        return F.lit(False)
    if any(w == "" for w in words):
        return text.isNotNull()
    return text.rlike(_alternation(words))


def mentions_wanted_not_unwanted(text: Column, wanted: Iterable[str], unwanted: Iterable[str]) -> Column:
    """``text`` contains a wanted word and no unwanted word, in one regex pass.

    An empty wanted list matches nothing; an empty unwanted list excludes
    nothing; an unwanted word beats a wanted one.
    """
    wanted, unwanted = list(wanted), list(unwanted)
    if not wanted:
        return F.lit(False)
    if any(w == "" for w in unwanted):
        return F.lit(False) & text.isNotNull()
    pattern = "(?s)^"
    if all(w != "" for w in wanted):
        pattern += f"(?=.*(?:{_alternation(wanted)}))"
    if unwanted:
        pattern += f"(?!.*(?:{_alternation(unwanted)}))"
    return text.rlike(pattern)


def status_class(status: Column) -> Column:
    """100 below 200, then 200, 300, 400, and 500 for 500 or more; NULL stays NULL."""
    return (
        F.when(status < 200, 100)
        .when(status < 300, 200)
        .when(status < 400, 300)
        .when(status < 500, 400)
        .when(status >= 500, 500)
    )
