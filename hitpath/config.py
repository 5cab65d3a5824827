"""Defaults shared by the jobs.

The values are those of the legacy log-mining pipeline, kept as
keyword-argument defaults so that every job can override them.
"""

from __future__ import annotations

# A physical log line is identified by where the web server wrote it.
LINE_KEY = ("server", "file", "byte_offset")

# Words searched for, lower-cased, in the request field by the filter stage.
DEFAULT_WANTED_WORDS = ("product",)
DEFAULT_UNWANTED_WORDS = ("image", "filter", "search", "rss", "browse", "site")

# Substring that marks crawler traffic anywhere in a line (case-sensitive).
BOT_MARKER = "bot"

# Static-asset markers of the optional asset filter (case-sensitive substrings).
STATIC_ASSET_MARKERS = (
    ".png", ".jpg", ".woff", ".js", ".ico", ".css", ".gif",
    ".ttf", ".json", ".eot", ".txt", ".php", "/settings/logo",
)

# A silence of this many seconds or more ends a visit.
SESSION_GAP_SECONDS = 900

# The extension report looks at this many trailing URL characters.
EXTENSION_TAIL_CHARS = 30

# k-means settings of the clustering stage.
KMEANS_K = 35
KMEANS_MAX_ITER = 15
KMEANS_SEED = 20240101

# Names of the 14 fixed positions of a behaviour vector, in vector order.
FEATURE_COLUMNS = (
    "request_count",
    "session_seconds",
    "session_pace_sum",
    "session_count",
    "status_1xx",
    "status_2xx",
    "status_3xx",
    "status_4xx",
    "status_5xx",
    "total_bytes",
    "get_count",
    "put_count",
    "post_count",
    "delete_count",
)
