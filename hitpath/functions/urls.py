"""Column expressions that generalise URLs and pick out file extensions.

URL template
------------
A URL is cut into its *pieces*: every maximal ``/`` followed by one or more
non-``/`` characters (the query string is not removed first, and nothing is
decoded or case-folded). A piece is dropped when it holds both an ASCII
letter and an ASCII digit, or a ``.`` followed by a lower-case ASCII letter,
or any of ``? - _ = + * & % $ # @ !``. A piece of ASCII digits only becomes
``/id_num``. The kept pieces are concatenated and every ``/null`` substring
is deleted in one left-to-right pass. ``/product/12/red-shoe`` becomes
``/product/id_num``; the result may be empty.

The rule is written as a chain of regular-expression rewrites so that it
stays inside generated code instead of running per-piece lambdas.

Extension
---------
The last 30 characters of the URL are its *tail*. A tail without a dot gives
no extension. Otherwise the extension is the text after the tail's last dot
(the whole tail when its only dot is its first character), cut before the
first ``&`` or ``?``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitpath.config import EXTENSION_TAIL_CHARS

# A piece that the template drops: letter and digit, dot and lower-case
# letter, or one of the listed punctuation marks.
_DROPPED_PIECE = (
    r"/(?:(?=[^/]*[A-Za-z])(?=[^/]*[0-9])|(?=[^/]*\.[a-z])|(?=[^/]*[?\-_=+*&%$#@!]))[^/]+"
)


def url_template(url: Column) -> Column:
    """The template of a URL by the rules in the module docstring."""
    # Text before the first slash belongs to no piece ("http:", "*", ...).
    s = F.regexp_replace(url, r"^[^/]*", "")
    # A slash followed by another slash or by the end starts no piece.
    s = F.regexp_replace(s, r"/+(?=/|\z)", "")
    # Now s is exactly the concatenation of the pieces.
    s = F.regexp_replace(s, _DROPPED_PIECE, "")
    s = F.regexp_replace(s, r"/[0-9]+(?=/|\z)", "/id_num")
    return F.replace(s, F.lit("/null"), F.lit(""))


def url_tail(url: Column, chars: int = EXTENSION_TAIL_CHARS) -> Column:
    """The last ``chars`` characters of the URL, or all of it if shorter."""
    return F.substring(url, -chars, chars)


def tail_has_extension(tail: Column) -> Column:
    """True when the tail holds a dot, so that it yields an extension."""
    return tail.contains(".")


def tail_extension(tail: Column) -> Column:
    """The extension of a tail that holds a dot."""
    return F.regexp_extract(tail, r"(?s)^(?:.+\.)?([^&?]*)", 1)
