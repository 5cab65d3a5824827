"""Reading ``ip;v0;v1;...`` behaviour-vector lines and ``template|index`` lines.

Vector lines are validated: trailing empty fields are dropped, the line is
split at ``;`` into an address and values, and every value, spaces trimmed,
must be a finite decimal number (plain or E notation). The expected width W
is the most frequent value count among lines whose values all parse;
lines of any other width are rejected. Identical lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _split_vector_lines(lines: DataFrame) -> DataFrame:
    fields = F.split(F.regexp_replace(F.col("line"), r";+\z", ""), ";", -1)
    values = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    trimmed = F.transform(values, lambda v: F.trim(v))
    parsed = F.transform(
        trimmed, lambda v: F.when(v.rlike(_NUMBER), v.try_cast("double"))
    )
    return lines.select(
        "line",
        fields[0].alias("ip"),
        parsed.alias("vector"),
    ).withColumn(
        "all_numeric",
        F.forall(
            F.col("vector"),
            lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
        ),
    ).withColumn("width", F.size("vector"))


def classify_vector_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``ip, vector, valid``.

    ``valid`` holds when every value parses and the width equals W. W comes
    from a one-row aggregate used as a scalar subquery, so classification
    stays a single lazy plan.
    """
    split = _split_vector_lines(lines.select("line").distinct())
    widths = (
        split.where("all_numeric")
        .groupBy("width")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.desc("width"))
        .limit(1)
        .select("width")
    )
    w = widths.scalar()
    return split.withColumn("valid", F.col("all_numeric") & (F.col("width") == w))


def valid_vectors(classified: DataFrame) -> DataFrame:
    """``ip, vector`` of the valid lines."""
    return classified.where("valid").select("ip", "vector")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The distinct invalid lines, verbatim."""
    return classified.where(~F.col("valid")).select("line")


def parse_vocabulary_lines(lines: DataFrame) -> DataFrame:
    """``template|index`` lines to ``template string, template_id int``.

    Each line splits at its last bar; the id must be a decimal integer in
    int range. Lines without a bar or with a bad id give no row; a template
    listed with several ids keeps the smallest.
    """
    line = F.col("line")
    template = F.regexp_extract(line, r"(?s)^(.*)\|[^|]*\z", 1)
    id_text = F.regexp_extract(line, r"(?s)\|([^|]*)\z", 1)
    ids = F.when(id_text.rlike(r"^[+-]?[0-9]+\z"), id_text.try_cast("int"))
    return (
        lines.where(line.contains("|"))
        .select(template.alias("template"), ids.alias("template_id"))
        .where(F.col("template_id").isNotNull())
        .groupBy("template")
        .agg(F.min("template_id").alias("template_id"))
    )
