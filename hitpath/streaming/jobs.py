"""Structured Streaming versions of the filter, report, visit and behaviour jobs.

Every ``start_*`` function takes a stream of shipped lines (see
:mod:`hitpath.streaming.shipped`), an output folder and a checkpoint
folder, and returns the started :class:`StreamingQuery`. Progress lives in
the checkpoint folder, and what a job remembers of earlier lines lives beside
its output, so a stopped query resumes where it stopped and counts each line
once. Give every checkpoint folder an output folder of its own. Every
``*_result`` function reads the current result from the output folder as a
batch DataFrame.

Outputs:

- kept lines, new addresses and new templates are appended, once each;
- URL counts, visits and behaviour records are revised: every micro-batch is summed by
  Spark first and then merged into the rows of the keys that it changes (see
  :mod:`hitpath.streaming.revisions`). A micro-batch repeated after a failure writes the
  same rows to the same place.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitpath.config import FEATURE_COLUMNS, LINE_KEY, SESSION_GAP_SECONDS
from hitpath.functions.grammar import matches_grammar, request_field, request_parts
from hitpath.operators import features as feat
from hitpath.operators.filters import kept_by_filter_stage, may_be_kept, record_is_kept
from hitpath.operators.intervals import bytes_of
from hitpath.operators.parsing import (
    parse_access_log,
    with_epoch,
    with_fields_where_parsed,
    with_numeric_status_bytes,
)
from hitpath.operators.ranking import number_in_order
from hitpath.operators.vocabulary import with_template
from hitpath.operators.sessions import hits_per_second, merge_visits, session_stats
from hitpath.runtime import ship_package
from hitpath.sources.sinks import read_if_written
from hitpath.streaming.revisions import Revisions
from hitpath.streaming.shipped import new_lines, remember, seen_lines, use_rocksdb_state

KEY = list(LINE_KEY)


def _start(df: DataFrame, checkpoint_dir: str, trigger: dict | None, **sink) -> StreamingQuery:
    ship_package(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    fmt = sink.pop("format", None)
    if fmt:
        writer = writer.format(fmt)
    for k, v in sink.pop("options", {}).items():
        writer = writer.option(k, v)
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink.pop("foreach_batch"))
    mode = sink.pop("mode", "append")
    return writer.outputMode(mode).start()


def _start_revising(
    stream: DataFrame, payload: Callable[[DataFrame], DataFrame], revise: Callable[[DataFrame, int], None],
    out_dir: str, checkpoint_dir: str, trigger: dict | None,
) -> StreamingQuery:
    """Call ``revise`` with the new lines of every micro-batch.

    ``payload`` adds what the job derives from a line, and leaves it null in lines that
    the job does not need: their positions still go into the memory of seen lines.
    """
    seen = seen_lines(os.path.join(out_dir, "seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = payload(batch.withColumn("size", bytes_of(F.col("line"))))
        new = new_lines(lines, seen, batch_id).persist()
        try:
            revise(new, batch_id)
            remember(new, seen, batch_id)
        finally:
            new.unpersist()

    return _start(stream, checkpoint_dir, trigger, foreach_batch=write)


# Kept lines ---------------------------------------------------------------


def start_filter_log(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each kept physical line, verbatim, once."""

    def payload(lines: DataFrame) -> DataFrame:
        kept = F.when(kept_by_filter_stage(F.col("line")), F.col("line"))
        return lines.select(*KEY, "size", kept.alias("line"))

    def append(new: DataFrame, batch_id: int) -> None:
        kept = new.where(F.col("line").isNotNull()).select(*KEY, "line")
        kept.write.mode("overwrite").parquet(os.path.join(out_dir, "kept", f"batch={batch_id}"))

    return _start_revising(stream, payload, append, out_dir, checkpoint_dir, trigger)


def filter_log_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "server string, file string, byte_offset long, line string"
    return read_if_written(spark, os.path.join(out_dir, "kept"), schema).select(*KEY, "line")


# URL counts ---------------------------------------------------------------


def _url_counts(out_dir: str) -> Revisions:
    return Revisions(os.path.join(out_dir, "counts"), ("url",), "url string, requests long")


def start_url_counts(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running requests per raw URL; changed counts are written with each batch."""

    def payload(lines: DataFrame) -> DataFrame:
        url = F.when(matches_grammar(F.col("line")), request_parts(request_field(F.col("line")))[1])
        return lines.select(*KEY, "size", url.alias("url"))

    def count(new: DataFrame, batch_id: int) -> None:
        urls = new.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
        _url_counts(out_dir).add(urls, batch_id)

    return _start_revising(stream, payload, count, out_dir, checkpoint_dir, trigger)


def url_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _url_counts(out_dir).current(spark)


# Distinct addresses -------------------------------------------------------


def start_unique_ips(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each client address of a parsed line the first time it is seen."""
    use_rocksdb_state(stream.sparkSession)
    ips = parse_access_log(stream.select("line")).select("ip").dropDuplicates(["ip"])
    return _start(ips, checkpoint_dir, trigger, format="parquet", options={"path": out_dir})


def unique_ips_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_if_written(spark, out_dir, "ip string")


# Hits shared by visits, behaviour and vocabulary -----------------------------


def _kept_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of the lines that the filter stage keeps, null in others, beside the other columns."""
    line = F.col("line")
    others = [c for c in lines.columns if c != "line"]
    rec = with_fields_where_parsed(lines.select(*others, F.when(may_be_kept(line), line).alias("line")))
    rec = rec.withColumn("_kept", record_is_kept())
    return rec.select(*others, *[F.when(F.col("_kept"), F.col(name)).alias(name) for name in fields])


def _hits(lines: DataFrame) -> DataFrame:
    """Position and size of every line, and the typed hit of those that the filter stage keeps."""
    fields = ("ip", "time_local", "verb", "url", "status", "bytes")
    rec = with_epoch(_kept_fields(lines.select(*KEY, "size", "line"), *fields))
    return with_numeric_status_bytes(with_template(rec)).select(
        *KEY, "size", "ip", F.col("epoch").cast("long"), "verb", "template", "status", "bytes"
    )


# Visits -------------------------------------------------------------------


def _visits(out_dir: str) -> Revisions:
    return Revisions(os.path.join(out_dir, "visits"), ("ip",), "ip string, start_epoch long, end_epoch long, hits long")


def _revise_visits(hits: DataFrame, out_dir: str, batch_id: int, gap: int) -> None:
    """Merge a batch's hits, summed by client and second, into the visits of their clients."""
    seconds = hits_per_second(hits).select(
        "ip", F.col("epoch").alias("start_epoch"), F.col("epoch").alias("end_epoch"), F.col("n").alias("hits")
    )
    visits = _visits(out_dir)
    merged = merge_visits(visits.touched(seconds, batch_id).unionByName(seconds), gap)
    visits.write(merged.drop("session_id"), batch_id)


def start_sessionize(
    stream: DataFrame, out_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, gap: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Revise each client's visits as hits arrive, late ones included."""

    def revise(new: DataFrame, batch_id: int) -> None:
        _revise_visits(new.where(F.col("epoch").isNotNull()), out_dir, batch_id, gap)

    return _start_revising(stream, _hits, revise, out_dir, checkpoint_dir, trigger)


def sessionize_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every client's visits as last revised, numbered from 0 in order of time."""
    place = F.row_number().over(Window.partitionBy("ip").orderBy("start_epoch"))
    return _visits(out_dir).current(spark).select(
        "ip", (place - 1).cast("bigint").alias("session_id"), "start_epoch", "end_epoch", "hits"
    )


# Vocabulary ---------------------------------------------------------------


def _vocabulary_writer(out_dir: str):
    """Number each batch's new templates after the ids of earlier batches.

    Ids never change once given. A replayed batch recomputes its ids from
    the batches before it and overwrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_if_written(spark, out_dir, "template string, template_id int, batch long")
        earlier = earlier.where(F.col("batch") < batch_id)
        base = earlier.agg(F.coalesce(F.max("template_id") + 1, F.lit(0)).alias("b")).first()["b"]
        # A filter on the template itself would move into the stream and parse every line twice.
        found = batch.groupBy("template").agg(F.count("template").alias("_n")).where("_n > 0").select("template")
        new = found.join(earlier.select("template"), "template", "left_anti").persist()
        try:
            numbered = number_in_order(new, "template", "_rank").select(
                "template", (F.lit(base) + F.col("_rank")).cast("int").alias("template_id")
            )
            numbered.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
        finally:
            new.unpersist()

    return write


def start_vocabulary(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Grow the template vocabulary of the kept lines with stable ids.

    ``stream`` holds shipped lines, or the ``template`` of lines that another job has parsed
    (see :func:`found_templates`). The vocabulary written so far tells which templates are
    new, so no other state is kept.
    """
    if "template" not in stream.columns:
        stream = with_template(_kept_fields(stream.select("line"), "url"))
    return _start(stream.select("template"), checkpoint_dir, trigger, foreach_batch=_vocabulary_writer(out_dir))


def vocabulary_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``template, template_id`` (ids in order of first appearance)."""
    log = read_if_written(spark, out_dir, "template string, template_id int, batch long")
    return log.select("template", "template_id")


# Behaviour records --------------------------------------------------------

_COUNTERS = [c for c in FEATURE_COLUMNS if not c.startswith("session_")]


def _counters(out_dir: str) -> Revisions:
    columns = ", ".join(f"{c} long" for c in _COUNTERS)
    return Revisions(os.path.join(out_dir, "counters"), ("ip",), f"ip string, {columns}")


def _templates(out_dir: str) -> Revisions:
    return Revisions(os.path.join(out_dir, "templates"), ("ip", "template"), "ip string, template string, hits long")


def _found(out_dir: str) -> str:
    return os.path.join(out_dir, "found_templates")


def found_templates(spark: SparkSession, out_dir: str) -> DataFrame:
    """A stream of the templates that each micro-batch of the behaviour records met.

    A vocabulary grown from it covers the same lines without parsing them again.
    """
    return spark.readStream.schema("template string").parquet(os.path.join(_found(out_dir), "*"))


def start_client_features(
    stream: DataFrame, out_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, gap: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Revise each client's behaviour record as hits arrive."""

    def revise(new: DataFrame, batch_id: int) -> None:
        found = new.where(F.col("template").isNotNull()).select("template").distinct()
        found.write.mode("overwrite").parquet(os.path.join(_found(out_dir), f"batch={batch_id}"))
        hits = new.where(F.col("epoch").isNotNull())
        _revise_visits(hits, out_dir, batch_id, gap)
        _counters(out_dir).add(feat.client_counters(hits), batch_id)
        _templates(out_dir).add(hits.groupBy("ip", "template").agg(F.count(F.lit(1)).alias("hits")), batch_id)

    return _start_revising(stream, _hits, revise, out_dir, checkpoint_dir, trigger)


def client_features_result(spark: SparkSession, out_dir: str, vocabulary: DataFrame) -> DataFrame:
    """The newest record per client, template counts indexed by ``vocabulary``
    renumbered in ascending template order."""
    ordered = number_in_order(vocabulary.select("template").distinct(), "template", "template_id")
    size = ordered.count()
    long = _templates(out_dir).current(spark).join(ordered, "template").select(
        "ip", F.col("template_id").cast("int"), "hits"
    )
    empty = F.array_repeat(F.lit(0).cast("bigint"), F.lit(size))
    record = _counters(out_dir).current(spark).join(session_stats(_visits(out_dir).current(spark)), "ip")
    record = record.join(feat.dense_template_counts(long, size), "ip", "left")
    return record.select("ip", *FEATURE_COLUMNS, F.coalesce("template_counts", empty).alias("template_counts"))
