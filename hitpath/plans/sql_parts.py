"""Building blocks of the SQL that checks the jobs (DuckDB dialect).

Each job module defines, beside the job, a ``*_SQL`` constant stating the
job's result in plain SQL over views named after the input tables
(``access_lines``, ``known_templates``, ``feature_lines``). The SQL is
written independently of the Spark code: it splits URLs into pieces with
list functions instead of regex rewrites, parses times with ``strptime``
and de-duplicates with ``DISTINCT``. The common table expressions below
are shared by those constants.
"""

from __future__ import annotations

# The log grammar (RE2 syntax; the same regular expression as the jobs use).
LINE_RE = r'^([^-]*)\s+-\s+(\S+)\s+\[(.+?)\]\s+"(.*?)"\s+(\S+)\s+(\S+)\s+"(.+?)"\s+"(.*?)"$'

# One row per physical line.
LINES = "lines AS (SELECT DISTINCT server, file, byte_offset, line FROM access_lines)"

# Parsed records with the request split into verb, url and protocol.
RECORDS = f"""parsed AS (
  SELECT server, file, byte_offset, line,
         regexp_extract(line, '{LINE_RE}',
           ['ip', 'remote_user', 'time_local', 'request', 'status', 'bytes', 'referer', 'user_agent']) AS g
  FROM lines WHERE regexp_matches(line, '{LINE_RE}')
),
records AS (
  SELECT server, file, byte_offset, line,
         g.ip AS ip, g.remote_user AS remote_user, g.time_local AS time_local, g.request AS request,
         CASE WHEN len(string_split(rtrim(g.request, ' '), ' ')) = 3
              THEN string_split(rtrim(g.request, ' '), ' ')[1] ELSE '' END AS verb,
         CASE WHEN len(string_split(rtrim(g.request, ' '), ' ')) = 3
              THEN string_split(rtrim(g.request, ' '), ' ')[2] ELSE '' END AS url,
         CASE WHEN len(string_split(rtrim(g.request, ' '), ' ')) = 3
              THEN string_split(rtrim(g.request, ' '), ' ')[3] ELSE '' END AS protocol,
         g.status AS status, g.bytes AS bytes, g.referer AS referer, g.user_agent AS user_agent
  FROM parsed
)"""

# Epoch seconds of a log time, honouring the offset (NULL when malformed).
TIME_SHAPE = r"'^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$'"


def epoch_utc_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {TIME_SHAPE}) THEN "
        f"CAST(epoch(try_strptime({col}, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) END"
    )


def epoch_wall_sql(col: str) -> str:
    return (
        f"CASE WHEN ({epoch_utc_sql(col)}) IS NOT NULL THEN "
        f"CAST(epoch(try_strptime(substr({col}, 1, 20), '%d/%b/%Y:%H:%M:%S')) AS BIGINT) END"
    )


def int_token_sql(col: str, type_name: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[+-]?[0-9]+$') THEN TRY_CAST({col} AS {type_name}) END"


# Filter stage with the default words, on records.
KEPT = """kept AS (
  SELECT * FROM records
  WHERE NOT contains(line, 'bot')
    AND contains(lower(request), 'product')
    AND NOT (contains(lower(request), 'image') OR contains(lower(request), 'filter')
             OR contains(lower(request), 'search') OR contains(lower(request), 'rss')
             OR contains(lower(request), 'browse') OR contains(lower(request), 'site'))
)"""

# URL template of every distinct URL of ``records``: pieces, drop rule,
# digit rule, concatenation, then removal of "/null".
TEMPLATES = r"""templates AS (
  SELECT url,
         replace(array_to_string(
           list_transform(
             list_filter(regexp_extract_all(url, '/[^/]+'),
               lambda p: NOT ((regexp_matches(p, '[A-Za-z]') AND regexp_matches(p, '[0-9]'))
                              OR regexp_matches(p, '\.[a-z]')
                              OR regexp_matches(p, '[?\-_=+*&%$#@!]'))),
             lambda p: CASE WHEN regexp_full_match(p, '/[0-9]+') THEN '/id_num' ELSE p END),
           ''), '/null', '') AS template
  FROM (SELECT DISTINCT url FROM records)
)"""

# The vocabulary of the kept lines.
VOCABULARY = """vocabulary AS (
  SELECT template, CAST(row_number() OVER (ORDER BY template) - 1 AS INTEGER) AS template_id
  FROM (SELECT DISTINCT t.template FROM kept k JOIN templates t USING (url))
)"""

# Typed hits of the kept lines: UTC epoch, current vocabulary ids.
HITS = f"""hits AS (
  SELECT k.server, k.file, k.byte_offset, k.ip, {epoch_utc_sql('k.time_local')} AS epoch, k.verb,
         v.template_id, {int_token_sql('k.status', 'INTEGER')} AS status,
         {int_token_sql('k.bytes', 'BIGINT')} AS bytes
  FROM kept k JOIN templates t USING (url) JOIN vocabulary v USING (template)
  WHERE {epoch_utc_sql('k.time_local')} IS NOT NULL
)"""

# The earlier vocabulary file: split at the last bar, smallest id per template.
KNOWN = r"""known AS (
  SELECT template, min(template_id) AS template_id FROM (
    SELECT regexp_extract(line, '^(?s:(.*))\|[^|]*$', 1) AS template,
           CASE WHEN regexp_matches(regexp_extract(line, '\|([^|]*)$', 1), '^[+-]?[0-9]+$')
                THEN TRY_CAST(regexp_extract(line, '\|([^|]*)$', 1) AS INTEGER) END AS template_id
    FROM known_templates WHERE contains(line, '|')
  ) WHERE template_id IS NOT NULL GROUP BY template
)"""

# Exported vectors: distinct lines, trailing empty fields dropped, values
# checked and parsed, width W the most frequent count of all-numeric lines.
VECTORS = r"""fl AS (
  SELECT line, string_split(regexp_replace(line, ';+$', ''), ';') AS f
  FROM (SELECT DISTINCT line FROM feature_lines)
),
fv AS (
  SELECT line, f[1] AS ip,
         list_transform(f[2:], lambda v: CASE
           WHEN regexp_full_match(trim(v, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(v, ' ') AS DOUBLE) END) AS vals
  FROM fl
),
fchk AS (
  SELECT line, ip, vals, len(vals) AS width,
         list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))) AS all_num
  FROM fv
),
w AS (
  SELECT width FROM fchk WHERE all_num OR len(vals) = 0
  GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1
),
vectors AS (
  SELECT ip, vals AS vector FROM fchk WHERE (all_num OR len(vals) = 0) AND width = (SELECT width FROM w)
)"""

STATS = """stats AS (
  SELECT CAST(pos - 1 AS INTEGER) AS pos, sum(x) AS total, count(x) AS n, stddev_pop(x) AS stddev
  FROM (SELECT unnest(vector) AS x, generate_subscripts(vector, 1) AS pos FROM vectors)
  GROUP BY pos
)"""


# Absolute z-scores of the valid vectors.
SCALED = """scaled AS (
  SELECT ip, list(CASE WHEN st.stddev > 0 THEN abs(x - st.total / st.n) / st.stddev ELSE 0.0 END
                  ORDER BY p) AS vector
  FROM (SELECT ip, unnest(vector) AS x, generate_subscripts(vector, 1) - 1 AS p FROM vectors) u
  JOIN stats st ON st.pos = u.p
  GROUP BY ip
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
