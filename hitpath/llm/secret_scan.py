"""Credentials in texts, judged by how many owners hold the same one.

Patterns find candidate secrets. Every candidate is then reduced to a hash and
counted over the whole corpus: in how many repositories and with how many owners
it occurs. A value that many owners hold was copied from documentation and
examples; one that stays with its owner looks like a live credential. The count
also decides about ``opaque`` strings, which no pattern can tell from harmless
identifiers: they are reported only where they stay with their owner.

All steps are DataFrame functions. Positions come from splitting a text at its
matches and summing the lengths of what lies before each of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitpath.llm.members import may_be_in
from hitpath.llm.storage import read_table, saved

_VALUE = r"[A-Za-z0-9+/_.=-]+"
_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGNED = rf"""{_NAME}["']?\x20*[:=]\x20*["']?"""

#: Kinds of candidates in report order, with the pattern of each.
PATTERNS = {
    "assign": _ASSIGNED + _VALUE,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}",
}
KINDS = list(PATTERNS)
PATTERN_KINDS = KINDS[:3]
SHORTEST_ASSIGNED = 6
#: A secret held by more owners than this is a copied example.
MOST_OWNERS = 3
MASK = "[REDACTED]"


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind with the length of the text between it and the last."""
    pattern = PATTERNS[kind]
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda match, gap: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), match.alias("match"), F.length(gap).alias("gap")
        ),
    )
    numbered = F.transform(pairs, lambda p, i: F.struct(p["kind"].alias("kind"), i.alias("nth"), p["match"].alias("match"), p["gap"].alias("gap")))
    return F.when(text.rlike(pattern), F.filter(numbered, lambda p: p["match"].isNotNull()))


def _is_candidate(kind: Column, match: Column, secret: Column) -> Column:
    opaque = match.rlike("[A-Z]") & match.rlike("[a-z]") & (F.size(F.array_distinct(F.split(match, ""))) >= 12)
    return (
        F.when(kind == KINDS.index("assign"), F.length(secret) >= SHORTEST_ASSIGNED)
        .when(kind == KINDS.index("opaque"), opaque)
        .otherwise(True)
    )


def _scan(docs: DataFrame, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` without their texts, and the secrets found in them."""
    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), text.alias("text")
    )
    rows = saved(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id", "owner", "repository",
            F.xxhash64("text").alias("text_hash"),
            *[_matches(F.col("text"), kind).alias(kind) for kind in KINDS],
        ),
        "candidates",
    )
    none = F.array().cast(rows.schema["hex"].dataType)
    found = rows.select(
        "row", "doc_id", "text_hash", "owner", "repository",
        F.explode(F.concat(*[F.coalesce(kind, none) for kind in KINDS])).alias("m"),
    ).select("row", "doc_id", "text_hash", "owner", "repository", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    secret = F.when(
        F.col("kind") == KINDS.index("assign"), F.regexp_replace("match", "^" + _ASSIGNED, "")
    ).otherwise(F.col("match"))
    found = (
        found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
        .withColumn("start", F.col("end") - F.length("match"))
        .withColumn("secret", secret)
        .where(_is_candidate(F.col("kind"), F.col("match"), F.col("secret")))
        .select(
            "row", "doc_id", "text_hash", "owner", "repository", "kind", "start", "end",
            F.sha2("secret", 256).alias("secret_sha256"),
        )
    )
    found = saved(found, "secrets")
    held = (
        found.groupBy("secret_sha256", "owner", "repository").agg(F.count(F.lit(1)).alias("times"))
        .groupBy("secret_sha256", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret_sha256")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        found.drop("owner", "repository")
        .join(saved(held, "holders"), "secret_sha256")
        .withColumn("live", F.col("owners") <= MOST_OWNERS)
        .where((F.col("kind") != KINDS.index("opaque")) | F.col("live"))
    )
    return rows.select("row", "doc_id"), judged


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row for each secret in ``docs`` (``doc_id``, ``text`` and the two named columns).

    Returns ``doc_id, kind, start, end`` (code points, end exclusive),
    ``secret_sha256``, ``owners``, ``repositories`` and ``live``. A repository
    belongs to its owner, so equal names under two owners are two repositories;
    where texts have no repository, each ``doc_id`` is one. A null owner or
    repository counts as one more. Null and empty texts hold no secrets. Secrets
    themselves are never returned.
    """
    names = F.array(*[F.lit(k) for k in KINDS])
    return _scan(docs, owner, repository)[1].select(
        "doc_id", names[F.col("kind")].alias("kind"), "start", "end",
        "secret_sha256", "owners", "repositories", "live",
    )


def _joined(spans: Column, keep: Callable[[Column], Column]) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            F.filter(spans, keep),
            lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secrets_by_document(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``, repeated rows and rows without secrets included.

    ``n_assign, n_access, n_hex`` count matches of the three sure patterns and
    ``base_sha256`` digests their spans, written ``kind:start:end`` by start and
    then kind. ``spans`` lists all reported spans in that form, ``live_spans``
    those of owner-specific secrets, and ``n_live`` counts them.
    """
    rows, found = _scan(docs, owner, repository)
    spans = found.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans")
    )
    every = rows.join(spans, "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))

    def count(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", keep)).cast("bigint")

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == KINDS.index(kind)

    return every.select(
        "doc_id",
        *[count(of_kind(k)).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(_joined(F.col("spans"), lambda s: s["kind"] < len(PATTERN_KINDS)), 256).alias("base_sha256"),
        _joined(F.col("spans"), lambda s: F.lit(True)).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        _joined(F.col("spans"), lambda s: s["live"]).alias("live_spans"),
    )


def redact_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every owner-specific secret in ``text`` replaced by a mask.

    All rows and columns stay. Copied examples and texts without secrets are
    unchanged.
    """
    found = _scan(docs, owner, repository)[1].where("live")
    spans = saved(
        found.dropDuplicates(["doc_id", "text_hash", "start", "end"])
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans")),
        "live-spans",
    )
    text = F.col("text")
    masked = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")),
        lambda done, s: F.when(
            s["start"] < done["at"],
            F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")),
        ).otherwise(
            F.struct(
                F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")), F.lit(MASK)).alias("out"),
                s["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))),
    )
    digest = F.xxhash64("text")
    maybe = may_be_in(spans.select("_hash"))(digest)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (digest == F.col("_hash"))
    joined = docs.where(maybe).join(spans, same, "left")
    changed = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), masked).otherwise(text))
    return docs.where(~maybe).unionByName(changed.select(*docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of ``documents``, whose ``source`` owns them."""
    return secrets_by_document(read_table(spark, tables_dir, "documents"))
