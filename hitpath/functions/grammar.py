"""Column expressions for the access-log line grammar.

A line is ``addr - user [time] "request" status bytes "referer" "agent"``.
The whole line must match one regular expression, mostly with lazy quantifiers:

- the address is any text without a hyphen,
- the referer is quoted and non-empty,
- the agent runs to the last quote of the line, so it absorbs any further
  quoted field that a server appends.

The pattern is evaluated by the JVM (``rlike`` / ``regexp_replace``), so the
match semantics are Java's. Fields are pulled out with a single
``regexp_replace`` that rewrites a matching line into its groups joined by
line feeds, instead of one regex evaluation per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line grammar, anchored at both ends of the input (``\z``, not ``$``,
# so a trailing line terminator cannot be skipped). The time group holds
# the bracketed text without its brackets.
LINE_PATTERN = (
    r'^([^-]*)\s+-\s+(\S+)\s+\[(.+?)\]\s+"(.*?)"\s+(\S+)\s+(\S+)\s+"(.+?)"\s+"(.*)"\z'
)

# Names of the eight groups, in pattern order.
LINE_FIELDS = (
    "ip", "remote_user", "time_local", "request",
    "status", "bytes", "referer", "user_agent",
)

# All groups go through one regexp_replace, one to a line. No group but the address
# can hold a line feed, so the address comes last and takes the rest of the text.
_JOINED_GROUPS = "\n".join(f"${i}" for i in (*range(2, len(LINE_FIELDS) + 1), 1))


def matches_grammar(line: Column) -> Column:
    """True when the whole line fits the log grammar."""
    return line.rlike(LINE_PATTERN)


def joined_fields(line: Column) -> Column:
    """The groups of a line that matches the grammar, one to a line; any other line as it is.

    The joined groups are always shorter than their line, as its quotes, brackets and
    hyphen are gone, so the lengths tell whether it matched.
    """
    return F.regexp_replace(line, LINE_PATTERN, _JOINED_GROUPS)


def split_fields(joined: Column) -> Column:
    """The eight joined groups as an array, the address last."""
    return F.split(joined, "\n", len(LINE_FIELDS))


def line_fields(line: Column) -> Column:
    """The eight groups of a line that matches the grammar, the address last.

    The line stands in this expression once. Spark repeats the expression behind a
    column in every filter that it moves below a projection, so each further mention
    would run the regular expression again.
    """
    return split_fields(joined_fields(line))


def request_field(line: Column) -> Column:
    """The request group of a line that matches the grammar."""
    return F.regexp_extract(line, LINE_PATTERN, 4)


def request_parts(request: Column) -> Column:
    """Split a request into ``[verb, url, protocol]``.

    Trailing spaces are removed, then the text is split at every single
    space. Exactly three tokens give the three parts; any other count gives
    three empty strings. Each part mentions the request once (see :func:`line_fields`).
    """
    return F.array(*[F.regexp_extract(F.rtrim(request), r"^([^ ]*) ([^ ]*) ([^ ]*)\z", i) for i in (1, 2, 3)])


def decimal_int(token: Column, type_name: str) -> Column:
    """A status or byte token read as a decimal integer; NULL otherwise.

    Tokens such as ``-`` or ``12a`` and values out of the type's range give
    NULL instead of failing the job.
    """
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast(type_name))
