"""Jobs from the filtered log to typed hits, visits and client behaviour.

Two flavours exist. The corrected one honours each line's UTC offset, lets
the hit after a long silence open the next visit and uses float pace. The
legacy one (``*_compat``) reads wall times as UTC, discards the hit that
ends a visit and uses integer pace for closed visits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import SESSION_GAP_SECONDS
from hitpath.operators import features, scaling, sessions
from hitpath.plans import sql_parts as _q
from hitpath.plans.tables import (
    current_vocabulary,
    hit_times,
    kept_records,
    known_vocabulary,
    templated_kept,
    typed_hits,
)
from hitpath.runtime import new_run_dir
from hitpath.sources.sinks import vector_text, write_lines, write_parquet


def _size(vocabulary: DataFrame) -> int:
    # V, the vector width beyond the 14 counters: one number to the driver.
    return int(vocabulary.count())


def project_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hits: UTC epoch and the current vocabulary's template ids."""
    kept = templated_kept(spark, tables_dir)
    return typed_hits(kept, current_vocabulary(kept))


def project_hits_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hits as the legacy stage made them: wall-time epochs and the
    earlier vocabulary's ids, unknown templates as id 0."""
    kept = kept_records(spark, tables_dir)
    return typed_hits(kept, known_vocabulary(spark, tables_dir), compat_time=True, miss_id=0)


def sessionize(spark: SparkSession, tables_dir: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of each client's hits by the corrected rule."""
    return sessions.sessionize(hit_times(spark, tables_dir), gap).select(
        "ip",
        F.col("session_id").cast("bigint"),
        "start_epoch",
        "end_epoch",
        F.col("hits").cast("bigint"),
    )


def sessionize_compat(spark: SparkSession, tables_dir: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits by the legacy rule, discarded hits left out, with ``open``."""
    return sessions.sessionize_compat(hit_times(spark, tables_dir, compat_time=True), gap)


def client_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit count, seconds and pace sum per client (corrected rule)."""
    return sessions.session_stats(sessionize(spark, tables_dir))


def client_session_stats_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit figures per client by the legacy rule."""
    return sessions.session_stats(sessionize_compat(spark, tables_dir))


def client_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One behaviour record per client of the filtered log (corrected rules)."""
    kept = templated_kept(spark, tables_dir)
    v = current_vocabulary(kept)
    return features.client_features(typed_hits(kept, v), _size(v))


def normalized_client_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute z-scores of the corrected client vectors."""
    vec = features.client_vectors(client_features(spark, tables_dir))
    return scaling.normalize_vectors(vec, scaling.feature_stats(vec))


def client_feature_histogram(
    spark: SparkSession, tables_dir: str, position: int = 0, bins: int = 10
) -> DataFrame:
    """Clients per equal-width bin of one position of the corrected vectors."""
    vec = features.client_vectors(client_features(spark, tables_dir))
    return scaling.histogram(vec.select(F.col("vector")[position].alias("x")), "x", bins)


def write_vectors(vectors: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``ip, vector`` as Parquet and as ``ip;v0;v1;...`` lines."""
    table = write_parquet(vectors, os.path.join(out_dir, "table"))
    line = F.concat_ws(";", F.col("ip"), vector_text(F.col("vector")))
    write_lines(table, line, os.path.join(out_dir, name))
    return table


def raw_client_vectors(hits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Client vectors of the legacy feature stage for typed wall-time hits."""
    rec = features.client_features(hits, _size(vocabulary), compat=True)
    return features.client_vectors(rec)


def vectorize_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The legacy feature stage over the current vocabulary; writes vector lines."""
    out = new_run_dir(spark, out_dir, "vectorize_clients")
    kept = templated_kept(spark, tables_dir, os.path.join(out, "kept"))
    v = current_vocabulary(kept, os.path.join(out, "vocabulary"))
    hits = typed_hits(kept, v, compat_time=True)
    return write_vectors(raw_client_vectors(hits, v), out, "vector-params")


def vectorize_with_known_templates(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The legacy feature stage against the earlier vocabulary (misses as id 0)."""
    out = new_run_dir(spark, out_dir, "vectorize_with_known_templates")
    kept = templated_kept(spark, tables_dir, os.path.join(out, "kept"))
    v = write_parquet(known_vocabulary(spark, tables_dir), os.path.join(out, "vocabulary"))
    hits = typed_hits(kept, v, compat_time=True, miss_id=0)
    return write_vectors(raw_client_vectors(hits, v), out, "vector-params")


# SQL (DuckDB) stating each job's result; see ``sql_parts``.

_BASE = (_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY)

# Typed hits with wall-time epochs, for the legacy visit rule.
_WALL_HITS = f"""whits AS (
  SELECT k.server, k.file, k.byte_offset, k.ip, {_q.epoch_wall_sql('k.time_local')} AS epoch, k.verb,
         v.template_id, {_q.int_token_sql('k.status', 'INTEGER')} AS status,
         {_q.int_token_sql('k.bytes', 'BIGINT')} AS bytes
  FROM kept k JOIN templates t USING (url) JOIN vocabulary v USING (template)
  WHERE {_q.epoch_wall_sql('k.time_local')} IS NOT NULL
)"""

# Visits by the corrected rule: a gap of 900 s or more opens the next one.
_SESSIONS = """sess AS (
  SELECT ip, CAST(sid AS BIGINT) AS session_id, min(epoch) AS start_epoch, max(epoch) AS end_epoch,
         CAST(count(*) AS BIGINT) AS hits
  FROM (SELECT ip, epoch, sum(brk) OVER (PARTITION BY ip ORDER BY epoch) - 1 AS sid
        FROM (SELECT ip, epoch,
                     CASE WHEN lag(epoch) OVER (PARTITION BY ip ORDER BY epoch) IS NULL
                            OR epoch - lag(epoch) OVER (PARTITION BY ip ORDER BY epoch) >= 900
                          THEN 1 ELSE 0 END AS brk
              FROM hits))
  GROUP BY ip, sid
)"""


def _compat_sessions(hits: str) -> str:
    """Visits by the legacy rule, hit by hit, as a recursive state machine."""
    return f"""ord AS (
  SELECT ip, epoch, row_number() OVER (PARTITION BY ip ORDER BY epoch) AS rn FROM {hits}
),
machine AS (
  SELECT ip, rn, epoch, epoch AS last, true AS is_open, 0 AS sid, false AS dropped
  FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.ip, o.rn, o.epoch,
         CASE WHEN NOT m.is_open OR o.epoch - m.last < 900 THEN o.epoch END,
         NOT m.is_open OR o.epoch - m.last < 900,
         CASE WHEN m.is_open AND o.epoch - m.last >= 900 THEN m.sid + 1 ELSE m.sid END,
         m.is_open AND o.epoch - m.last >= 900
  FROM machine m JOIN ord o ON o.ip = m.ip AND o.rn = m.rn + 1
),
final AS (
  SELECT ip, arg_max(is_open, rn) AS still_open, arg_max(sid, rn) AS last_sid FROM machine GROUP BY ip
),
csess AS (
  SELECT m.ip, CAST(m.sid AS BIGINT) AS session_id, min(m.epoch) AS start_epoch,
         max(m.epoch) AS end_epoch, CAST(count(*) AS BIGINT) AS hits,
         bool_or(f.still_open AND m.sid = f.last_sid) AS open
  FROM machine m JOIN final f USING (ip)
  WHERE NOT m.dropped
  GROUP BY m.ip, m.sid
)"""


def _stats(sess: str, compat: bool) -> str:
    pace = (
        "CASE WHEN open THEN (end_epoch - start_epoch) / hits "
        "ELSE CAST((end_epoch - start_epoch) // hits AS DOUBLE) END"
        if compat
        else "(end_epoch - start_epoch) / hits"
    )
    return f"""sstats AS (
  SELECT ip, CAST(count(*) AS BIGINT) AS session_count,
         CAST(sum(end_epoch - start_epoch) AS BIGINT) AS session_seconds,
         CAST(sum({pace}) AS DOUBLE) AS session_pace_sum
  FROM {sess} GROUP BY ip
)"""


def _record(hits: str, vocabulary: str = "vocabulary") -> str:
    return f"""counters AS (
  SELECT ip, CAST(count(*) AS BIGINT) AS request_count,
         CAST(count_if(status < 200) AS BIGINT) AS status_1xx,
         CAST(count_if(status >= 200 AND status < 300) AS BIGINT) AS status_2xx,
         CAST(count_if(status >= 300 AND status < 400) AS BIGINT) AS status_3xx,
         CAST(count_if(status >= 400 AND status < 500) AS BIGINT) AS status_4xx,
         CAST(count_if(status >= 500) AS BIGINT) AS status_5xx,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
         CAST(count_if(verb = 'GET') AS BIGINT) AS get_count,
         CAST(count_if(verb = 'PUT') AS BIGINT) AS put_count,
         CAST(count_if(verb = 'POST') AS BIGINT) AS post_count,
         CAST(count_if(verb = 'DELETE') AS BIGINT) AS delete_count
  FROM {hits} GROUP BY ip
),
tcounts AS (
  SELECT c.ip, list(CAST(coalesce(n.hits, 0) AS BIGINT) ORDER BY v.template_id) AS template_counts
  FROM counters c CROSS JOIN {vocabulary} v
  LEFT JOIN (SELECT ip, template_id, count(*) AS hits FROM {hits} GROUP BY ip, template_id) n
    ON n.ip = c.ip AND n.template_id = v.template_id
  GROUP BY c.ip
),
rec AS (
  SELECT c.ip, c.request_count, s.session_seconds, s.session_pace_sum, s.session_count,
         c.status_1xx, c.status_2xx, c.status_3xx, c.status_4xx, c.status_5xx, c.total_bytes,
         c.get_count, c.put_count, c.post_count, c.delete_count,
         coalesce(t.template_counts, CAST([] AS BIGINT[])) AS template_counts
  FROM counters c JOIN sstats s USING (ip) LEFT JOIN tcounts t USING (ip)
)"""


_VECTOR = """list_concat([CAST(request_count AS DOUBLE), session_seconds, session_pace_sum, session_count,
              status_1xx, status_2xx, status_3xx, status_4xx, status_5xx, total_bytes,
              get_count, put_count, post_count, delete_count],
             list_transform(template_counts, lambda x: CAST(x AS DOUBLE)))"""

PROJECT_HITS_SQL = _q.with_ctes(*_BASE, _q.HITS) + """
SELECT server, file, byte_offset, ip, epoch, verb, template_id, status, bytes FROM hits"""

PROJECT_HITS_COMPAT_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.KNOWN) + f"""
SELECT k.server, k.file, k.byte_offset, k.ip, {_q.epoch_wall_sql('k.time_local')} AS epoch, k.verb,
       coalesce(kn.template_id, 0) AS template_id,
       {_q.int_token_sql('k.status', 'INTEGER')} AS status, {_q.int_token_sql('k.bytes', 'BIGINT')} AS bytes
FROM kept k JOIN templates t USING (url) LEFT JOIN known kn ON kn.template = t.template
WHERE {_q.epoch_wall_sql('k.time_local')} IS NOT NULL"""

SESSIONIZE_SQL = _q.with_ctes(*_BASE, _q.HITS, _SESSIONS) + """
SELECT ip, session_id, start_epoch, end_epoch, hits FROM sess"""

SESSIONIZE_COMPAT_SQL = "WITH RECURSIVE " + _q.with_ctes(
    *_BASE, _WALL_HITS, _compat_sessions("whits")
)[len("WITH "):] + "SELECT ip, session_id, start_epoch, end_epoch, hits, open FROM csess"

CLIENT_SESSION_STATS_SQL = _q.with_ctes(*_BASE, _q.HITS, _SESSIONS, _stats("sess", False)) + """
SELECT ip, session_count, session_seconds, session_pace_sum FROM sstats"""

CLIENT_SESSION_STATS_COMPAT_SQL = "WITH RECURSIVE " + _q.with_ctes(
    *_BASE, _WALL_HITS, _compat_sessions("whits"), _stats("csess", True)
)[len("WITH "):] + "SELECT ip, session_count, session_seconds, session_pace_sum FROM sstats"

CLIENT_FEATURES_SQL = _q.with_ctes(
    *_BASE, _q.HITS, _SESSIONS, _stats("sess", False), _record("hits")
) + "SELECT * FROM rec"

VECTORIZE_CLIENTS_SQL = "WITH RECURSIVE " + _q.with_ctes(
    *_BASE, _WALL_HITS, _compat_sessions("whits"), _stats("csess", True), _record("whits")
)[len("WITH "):] + f"SELECT ip, {_VECTOR} AS vector FROM rec"

NORMALIZED_CLIENT_FEATURES_SQL = _q.with_ctes(
    *_BASE, _q.HITS, _SESSIONS, _stats("sess", False), _record("hits"),
    f"vectors AS (SELECT ip, {_VECTOR} AS vector FROM rec)", _q.STATS, _q.SCALED,
) + "SELECT ip, vector FROM scaled"

# Hits against the earlier vocabulary file: wall-time epochs, misses as id 0.
_KNOWN_HITS = f"""khits AS (
  SELECT k.server, k.file, k.byte_offset, k.ip, {_q.epoch_wall_sql('k.time_local')} AS epoch, k.verb,
         coalesce(kn.template_id, 0) AS template_id, {_q.int_token_sql('k.status', 'INTEGER')} AS status,
         {_q.int_token_sql('k.bytes', 'BIGINT')} AS bytes
  FROM kept k JOIN templates t USING (url) LEFT JOIN known kn ON kn.template = t.template
  WHERE {_q.epoch_wall_sql('k.time_local')} IS NOT NULL
),
kslots AS (SELECT CAST(range AS INTEGER) AS template_id FROM range((SELECT count(*) FROM known)))"""

VECTORIZE_WITH_KNOWN_TEMPLATES_SQL = "WITH RECURSIVE " + _q.with_ctes(
    _q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.KNOWN, _KNOWN_HITS,
    _compat_sessions("khits"), _stats("csess", True), _record("khits", "kslots"),
)[len("WITH "):] + f"SELECT ip, {_VECTOR} AS vector FROM rec"
