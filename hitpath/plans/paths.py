"""How clients move through the shop's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.config import SESSION_GAP_SECONDS
from hitpath.operators.parsing import with_epoch
from hitpath.operators.paths import template_moves
from hitpath.plans import sql_parts as _q
from hitpath.plans.tables import KEY, templated_kept


def template_transitions(spark: SparkSession, tables_dir: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves from one URL template to the next within visits, and the clients that made them."""
    kept = with_epoch(templated_kept(spark, tables_dir)).where(F.col("epoch").isNotNull())
    return template_moves(kept.select(*KEY, "ip", F.col("epoch").cast("bigint").alias("epoch"), "template"), gap)


TEMPLATE_TRANSITIONS_SQL = _q.with_ctes(_q.LINES, _q.RECORDS, _q.KEPT, _q.TEMPLATES, _q.VOCABULARY, _q.HITS) + """,
steps AS (
  SELECT ip, epoch, template, lead(epoch) OVER w AS next_epoch, lead(template) OVER w AS next_template
  FROM hits JOIN vocabulary USING (template_id)
  WINDOW w AS (PARTITION BY ip ORDER BY epoch, server, file, byte_offset)
)
SELECT template AS from_template, next_template AS to_template,
       CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM steps WHERE next_epoch - epoch < 900
GROUP BY template, next_template"""
