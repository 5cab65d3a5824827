"""A Merkle manifest of a dataset, and checks of received copies against it.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, are hashed
in runs of three until one node is left, the source's subroot; the subroots, in order
of their source, are hashed the same way to the root of the dataset. A copy of a
document is right if its leaf leads to that root through its siblings.

Leaves are handled in blocks of neighbours. Only the top node of a block and those
above it are stored. To check a block, the coordinates of the nodes that it lacks on
the way to the root are worked out once for all its leaves, and the nodes are fetched
once. All other nodes follow from the block's own leaves, so that each leaf's full
proof is put together in the task and never stored or sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitpath.llm.storage import saved, ship_package

#: Nodes that are hashed together.
RUN = 3
#: Levels that one block spans by default: it has RUN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8
#: Name of the tree over the subroots. Those of the sources are empty or start with ``s``.
TOP = "top"


def leaf_digest(*columns: str) -> Column:
    """Hexadecimal SHA-256 of a row: each value after its length in bytes, or ``-`` for null."""
    texts = (F.col(c).cast("string") for c in columns)
    fields = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*fields), 256)


LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _run_around(low: int, high: int, size: int) -> tuple[int, int]:
    """The range of whole runs that nodes ``low`` to ``high`` belong to on a level."""
    return low - low % RUN, min(size, -(-high // RUN) * RUN)


def missing_nodes(size: int, low: int, high: int) -> list[tuple[int, int]]:
    """Level and place of all nodes that leaves ``low`` to ``high`` lack on their way up.

    ``size`` is the number of leaves of the tree. Nodes that follow from the leaves
    themselves are not among them.
    """
    missing, level = [], 0
    while size > 1:
        start, end = _run_around(low, high, size)
        missing += [(level, place) for place in [*range(start, low), *range(high, end)]]
        low, high, size, level = start // RUN, -(-end // RUN), -(-size // RUN), level + 1
    return missing


class Multiproof:
    """All nodes on the way from neighbouring leaves to the top of their tree."""

    def __init__(self, size: int, low: int, leaves: list[str], fetched: dict[tuple[int, int], str]):
        self._levels: list[tuple[int, list[str]]] = []
        nodes, level = leaves, 0
        while size > 1:
            high = low + len(nodes)
            start, end = _run_around(low, high, size)
            before = [fetched[level, place] for place in range(start, low)]
            nodes = [*before, *nodes, *(fetched[level, place] for place in range(high, end))]
            self._levels.append((start, nodes))
            nodes = [joined_digest(nodes[at : at + RUN]) for at in range(0, len(nodes), RUN)]
            low, size, level = start // RUN, -(-size // RUN), level + 1
        self.top = nodes[0]

    def siblings(self, place: int) -> list[tuple[list[str], list[str]]]:
        """What stands left and right of a leaf's branch, level by level."""
        found = []
        for start, nodes in self._levels:
            at = place - start
            first = at - at % RUN
            found.append((nodes[first:at], nodes[at + 1 : first + RUN]))
            place //= RUN
        return found


def fold(leaf: str, siblings: list[tuple[list[str], list[str]]]) -> str:
    """The top that a leaf leads to."""
    for left, right in siblings:
        leaf = joined_digest([*left, leaf, *right])
    return leaf


def _placed(rows: DataFrame, order: list[str], job: str) -> DataFrame:
    """Stored ``rows`` as leaves of their ``tree`` in the given order: with ``place``, ``size`` and ``level``.

    Rows are sorted in ranges over all machines, so a tree may be of any size.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("row_id", F.monotonically_increasing_id()), job)
    ranged = ranged.withColumn("part", F.shiftright("row_id", 33))
    parts = ranged.groupBy("tree", "part").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "part", (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    placed = ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("row_id") - F.col("shift"))
    return saved(placed.withColumn("level", F.lit(0)).drop("row_id", "part", "shift"), job)


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / RUN**levels)


_NODE = ("tree", "size", "level", "place", "digest")


def _climber(levels: int, every: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that gives the nodes above one block, up to the node it ends in or the top of its tree.

    Those between the block and that last level are left out unless ``every`` is set.
    """
    return lambda group: _climb(group, levels, every)


def _climb(group: pa.Table, levels: int, every: bool) -> pa.Table:
    group = group.sort_by("place")
    tree, size, level, place = (group[c][0].as_py() for c in _NODE[:4])
    nodes, rows = group["digest"].to_pylist(), []
    for step in range(1, levels + 1):
        if size == 1:
            break
        nodes = [joined_digest(nodes[at : at + RUN]) for at in range(0, len(nodes), RUN)]
        place, size = place // RUN, -(-size // RUN)
        if every or step == levels or size == 1:
            rows += [(tree, size, level + step, place + i, digest) for i, digest in enumerate(nodes)]
    return pa.table([*map(list, zip(*rows, strict=True))], schema=_NODE_ARROW)


_NODE_ARROW = pa.schema(
    [("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string())]
)


def _nodes(leaves: DataFrame, levels: int, every: bool = False) -> DataFrame:
    """Stored nodes of all trees: the top nodes of blocks of leaves and all above them.

    The top of a tree has the ``size`` 1; a lone leaf is its tree's top. With ``every``
    the leaves and the nodes inside their blocks are stored too.
    """
    found, level, below = leaves.where(F.lit(every) | (F.col("size") == 1)).select(*_NODE), 0, leaves
    while not below.where("size > 1").isEmpty():
        above = below.where("size > 1").select(*_NODE).groupBy("tree", _block(levels)).applyInArrow(
            _climber(levels, every or level > 0),
            "tree string, size bigint, level int, place bigint, digest string",
        )
        above = saved(above, "nodes")
        level += levels
        found, below = found.union(above), above.where(F.col("level") == level)
    return found


@dataclass(frozen=True)
class Manifest:
    """Stored tables that describe a dataset.

    ``leaves`` has ``tree, place, size, doc_id, copy, digest``, ``nodes`` the nodes from
    the tops of blocks upward, and ``trees`` each source's ``tree``, its ``number`` in the
    order of sources, and ``sources``, how many there are. A block spans ``levels`` levels.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    levels: int


def _digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tree`` and ``digest`` of each row, and ``copy``, which numbers rows of one ``doc_id``."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("tree"),
        leaf_digest(*LEAF_COLUMNS).alias("digest"),
    )
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("tree", "digest"))
    return rows.withColumn("copy", copy)


def build_manifest(docs: DataFrame, levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash all rows of ``docs`` (``doc_id, source, lang, n_chars, text``) into one tree.

    Sources are in order of their UTF-8 bytes, null first. Rows of a source that share a
    ``doc_id`` are in order of their digests; null is the smallest ``doc_id``. Other
    columns are ignored. No rows give a manifest without leaves. ``levels`` sets how many
    leaves a task handles at once and changes no digest.
    """
    ship_package(docs.sparkSession)
    leaves = _placed(saved(_digests(docs), "digests"), ["doc_id", "digest"], "leaves")
    nodes = saved(_nodes(leaves, levels), "nodes")
    subroots = nodes.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    tops = _placed(subroots, ["source"], "subroots")
    trees = tops.select(F.col("source").alias("tree"), F.col("place").alias("number"), F.col("size").alias("sources"))
    return Manifest(leaves, saved(nodes.union(_nodes(tops, levels, every=True)), "nodes"), trees, levels)


def _requests(batches: Iterator[pd.DataFrame], leaves: int) -> Iterator[pd.DataFrame]:
    """Coordinates of all nodes that each block lacks, in its own tree and the one above."""
    for batch in batches:
        rows = []
        for block in batch.itertuples(index=False):
            low = block.block * leaves
            own = missing_nodes(block.size, low, min(block.size, low + leaves))
            upper = missing_nodes(block.sources, block.number, block.number + 1)
            rows += [(block.tree, block.block, block.tree, *at) for at in own]
            rows += [(block.tree, block.block, TOP, *at) for at in upper]
        yield pd.DataFrame(rows, columns=["tree", "block", "in_tree", "level", "place"])


_CHECKED = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    + [("verified", pa.bool_())]
)


def _check(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Put together and fold the proofs of one block."""
    leaves = leaves.sort_by("place")
    nodes: dict[str, dict[tuple[int, int], str]] = {}
    for node in fetched.to_pylist():
        nodes.setdefault(node["in_tree"], {})[node["level"], node["place"]] = node["digest"]
    tree, size, place, number, sources = (
        leaves[c][0].as_py() for c in ("tree", "size", "place", "number", "sources")
    )
    digests = leaves["digest"].to_pylist()
    own = Multiproof(size, place, digests, nodes.get(tree, {}))
    upper = Multiproof(sources, number, [own.top], nodes.get(TOP, {}))
    to_root = upper.siblings(number)
    rows = []
    for at, (leaf, received) in enumerate(zip(digests, leaves["received"].to_pylist(), strict=True)):
        siblings = own.siblings(place + at) + to_root
        proof = joined_digest([digest for sides in siblings for side in sides for digest in side])
        folded = None if received is None else fold(received, siblings)
        rows.append((leaf, own.top, upper.top, proof, folded, folded == upper.top))
    return pa.table([leaves["doc_id"], *map(list, zip(*rows, strict=True))], schema=_CHECKED)


def verify(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Check received documents against a manifest.

    Returns one row for each leaf of the manifest: ``doc_id``, its ``leaf``, ``subroot``
    and ``root``, ``proof_sha256`` (of all siblings from the leaf to the root, left to
    right), ``folded_root`` (where the received document leads) and ``verified``
    (whether that is the root). A document that was not received has a null
    ``folded_root`` and is not verified. Received documents whose ``doc_id`` the
    manifest lacks are ignored. Rows that share a ``doc_id`` are matched in order of
    their source and digest.
    """
    ship_package(received.sparkSession)
    block = _block(manifest.levels).alias("block")
    blocks = manifest.leaves.select("tree", "size", block).distinct().join(manifest.trees, "tree")
    leaves_each = RUN**manifest.levels
    requests = blocks.mapInPandas(
        lambda batches: _requests(batches, leaves_each),
        "tree string, block bigint, in_tree string, level int, place bigint",
    )
    nodes = manifest.nodes.select(F.col("tree").alias("in_tree"), "level", "place", "digest")
    fetched = requests.join(nodes, ["in_tree", "level", "place"])

    copies = _digests(received).select(
        F.col("doc_id").alias("copy_of"), F.col("copy").alias("copy_number"), F.col("digest").alias("received")
    )
    same = F.col("doc_id").eqNullSafe(F.col("copy_of")) & (F.col("copy") == F.col("copy_number"))
    leaves = manifest.leaves.join(copies, same, "left").join(manifest.trees, "tree")
    leaves = leaves.select(
        block, "tree", "size", "place", "number", "sources", "doc_id", "digest", "received"
    )
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _check,
        "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
