"""Groups of near-identical texts, by MinHash with tensored banding.

Each text becomes its set of word shingles. Identical sets are one class, so
exact copies are settled by a hash aggregate and only one text per class goes
on. Candidates then come from MinHash tables whose keys are *pairs* taken from
two small collections of sub-keys: 13 + 13 sub-keys of 3 minhashes each give
169 tables of 6 minhashes from 78 minhashes instead of 1,014. A pair of texts
with a similarity of 0.8 misses every table with a probability below 2 in
10,000, and below 1 in 100,000 from 0.87.

Inside a table, classes are only linked to the smallest class that shares their
key, never to one another. Classes that meet in any table form a family, so two
classes that share a key are always in one. Each family is then compared completely, on
full shingle sets, by matrix products over blocks of bounded size, and what
leaves a block is one link per text, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm import words
from hitpath.llm.components import connected_components
from hitpath.llm.members import may_be_in
from hitpath.llm.storage import read_table, saved, ship_package

SUB_KEYS = 13
SUB_KEY_HASHES = 3
#: A block of a family holds about this many texts and characters at most.
BLOCK_TEXTS = 1024
BLOCK_CHARS = 16_000_000

_FACTORS, _OFFSETS = (
    np.random.Generator(np.random.PCG64(seed)).integers(
        0, 2**63, (2 * SUB_KEYS * SUB_KEY_HASHES, 1), dtype=np.uint64
    )
    * np.uint64(2)
    + np.uint64(1)
    for seed in (7, 8)
)


def sub_keys(shingles: np.ndarray) -> np.ndarray:
    """The two collections of sub-keys of a shingle set, one after the other."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 16_384):
        part = shingles[start : start + 16_384]
        np.minimum(least, (part * _FACTORS + _OFFSETS).min(axis=1), out=least)
    groups = least.reshape(-1, SUB_KEY_HASHES)
    keys = np.arange(len(groups), dtype=np.uint64)
    for column in groups.T:
        keys = words.mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            found = words.shingles(text.as_py(), width)
            keys = sub_keys(found) if len(found) else np.zeros(0, np.int64)
            content = [int(words.mix(found + np.uint64(s)).sum().view(np.int64)) for s in (1, 2)]
            rows.append((len(found), *content, len(text.as_py() or ""), keys))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [*[pa.int64()] * 4, pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_shingles", "content_1", "content_2", "chars", "sub_keys"],
        )


def _shared(keys: DataFrame) -> DataFrame:
    """Each ``key`` that several classes have, with the smallest of them."""
    ends = keys.groupBy("key").agg(F.min("class_id").alias("a"), F.max("class_id").alias("last"))
    return saved(ends.where("a < last").select("key", "a"), "shared-keys")


def _families(classes: DataFrame) -> DataFrame:
    """``node, component`` of classes that may hold a link: see the module's text.

    A table's key can only be shared if both of its sub-keys are, so sub-keys that
    one class alone has are removed before any are combined.
    """
    single = classes.select("class_id", F.posexplode("sub_keys").alias("place", "key"))
    side = lambda first: F.collect_list(F.when((F.col("place") < SUB_KEYS) == first, F.col("key")))
    keys = (
        single.join(_shared(single).select("key"), "key")
        .groupBy("class_id").agg(side(True).alias("first"), side(False).alias("second"))
        .select("class_id", F.explode("first").alias("one"), "second")
        .select("class_id", "one", F.explode("second").alias("two"))
        .select("class_id", F.xxhash64("one", "two").alias("key"))
    )
    return connected_components(keys.join(_shared(keys), "key").select("a", F.col("class_id").alias("b")))


def links_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set of its component in the block.

    Two sets are linked if ``100 * shared >= percent * union``. Only elements
    found in more than one set can be shared, so the incidence matrix keeps
    those alone and is multiplied a thousand columns at a time.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(count), sizes)
    elements, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    owner, rank = owner[rank >= 0], rank[rank >= 0]
    order = np.argsort(rank, kind="stable")
    owner, rank = owner[order], rank[order]
    shared = np.zeros((count, count), np.float32)
    step = 1024
    for low in range(0, int(rank[-1]) + 1 if len(rank) else 0, step):
        a, b = np.searchsorted(rank, (low, low + step))
        part = np.zeros((count, min(step, int(rank[-1]) + 1 - low)), np.float32)
        part[owner[a:b], rank[a:b] - low] = 1
        shared += part @ part.T
    linked = np.empty((count, count), bool)
    for at in range(0, count, 128):
        some = shared[at : at + 128].astype(np.int64)
        linked[at : at + 128] = 100 * some >= percent * (sizes[at : at + 128, None] + sizes - some)
    first = np.full(count, -1)
    for i in range(count):
        if first[i] < 0:
            first[i], edge = i, np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (first < 0))
                first[edge] = i
    return first


def _confirm(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    group = group.sort_values("class_id")
    ids = group["class_id"].to_numpy()
    first = links_in_block([words.shingles(t, width) for t in group["text"]], percent)
    return pd.DataFrame({"a": ids, "b": ids[first]})[ids != ids[first]]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id`` bigint, ``text`` string) by similarity.

    Two texts are linked if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union; groups are what links connect. Words are
    separated by ASCII white space and compared with A-Z in lower case.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept`` (whether the
    row is that document). A null, empty or blank text has no shingles and is
    linked with nothing. Rows with an equal ``doc_id`` are one document of the
    group and get the same ``component_id`` if their texts are linked. A null
    ``doc_id`` is never linked and has a null ``component_id``. Other columns are
    ignored; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(
        texts.mapInArrow(
            lambda batches: _sketch(batches, width),
            "doc_id bigint, n_shingles bigint, content_1 bigint, content_2 bigint, chars bigint, sub_keys array<bigint>",
        ),
        "sketches",
    )
    content = ["n_shingles", "content_1", "content_2"]
    present = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = saved(present.groupBy(*content).agg(F.min("doc_id").alias("class_id")), "classes")
    classes = present.join(copies, content).where("doc_id = class_id").dropDuplicates(["class_id"])
    families = saved(_families(classes), "families")

    maybe = may_be_in(families.select("node"))(F.col("doc_id"))
    members = texts.where(maybe).join(
        families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"
    ).withColumnRenamed("doc_id", "class_id")
    blocks = saved(
        families.join(classes.select(F.col("class_id").alias("node"), "chars"), "node")
        .groupBy(F.col("component").alias("family"))
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("chars").alias("chars"))
        .select(
            "family",
            F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARS))
            .cast("int").alias("blocks"),
        ),
        "blocks",
    )
    mine = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    compared = (
        members.join(blocks, "family")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family", "class_id", "text",
            F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"),
        )
    )
    links = compared.groupBy("family", "one", "two").applyInPandas(
        lambda group: _confirm(group, width, percent), "a bigint, b bigint"
    )
    groups = saved(connected_components(links), "groups")

    labelled = (
        copies.join(groups, copies.class_id == groups.node, "left")
        .select(*content, F.coalesce("component", "class_id").alias("component_id"))
    )
    return (
        sketches.select("doc_id", *content)
        .join(saved(labelled, "labels"), content, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without those that repeat another text, exactly or nearly.

    Of each group the row with the smallest ``doc_id`` stays, with all its columns.
    Of rows equal in ``doc_id`` and ``text`` one stays. Rows without a ``doc_id`` or
    a text that has words all stay.
    """
    groups = saved(near_duplicates(docs, width, percent).select("doc_id", "kept"), "kept")
    known = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("kept").alias("kept"))
    checked = saved(known.where("n > 1 OR NOT kept").select("doc_id", "kept"), "repeated")
    maybe = may_be_in(checked.select("doc_id"))(F.col("doc_id"))
    gone = checked.where("NOT kept").select("doc_id")
    stay = docs.where(maybe).join(gone, "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~maybe).unionByName(stay.dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, similarity 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=80)
