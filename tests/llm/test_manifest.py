"""Merkle manifests against a plain version of the whole tree."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hitpath.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    values = (row[c] for c in manifest.LEAF_COLUMNS)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top of a tree, and the siblings of every leaf by level, by hashing all of it."""
    found, nodes, above = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at - at % 3
            found[leaf].append((nodes[first:at], nodes[at + 1 : first + 3]))
        nodes, above = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in above]
    return nodes[0], found


def expected(rows, received) -> list[tuple]:
    """The result of a check, for documents with different ids."""
    rows = sorted(rows, key=lambda r: ((r["source"] or "").encode(), r["source"] is not None, r["doc_id"]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r["source"])]
    trees = [paths([leaf_of(r) for r in g]) for g in groups]
    root, upper = paths([top for top, _ in trees])
    out = []
    for group, (subroot, proofs), to_root in zip(groups, trees, upper, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            sides = proof + to_root
            folded = received.get(row["doc_id"])
            for left, right in sides if folded else ():
                folded = sha(*left, folded, *right)
            siblings = sha(*(d for s in sides for side in s for d in side))
            out.append((row["doc_id"], leaf_of(row), subroot, root, siblings, folded, folded == root))
    return sorted(out)


SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, place int, tree string"


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_those_of_the_whole_tree(spark, levels):
    sources = [None, "", "a", "b", "é", "top", "s"]
    counts = [4, 1, 41, 9, 10, 2, 3]
    rows, number = [], 0
    for source, count in zip(sources, counts, strict=True):
        for _ in range(count):
            number += 1
            text = None if number % 7 == 0 else f"Line {number}\nmade up for the test é"
            rows.append(((number * 37) % 101, source, "en" if number % 3 else None, number, text, 0, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    received = docs.where("doc_id <> 5").withColumn("text", changed)
    got = manifest.verify(manifest.build_manifest(docs, levels), received).collect()
    leaves = {r["doc_id"]: leaf_of(r) for r in received.collect()}
    assert sorted(map(tuple, got)) == expected(docs.collect(), leaves)


def test_what_a_block_lacks_is_little(spark):
    block = 3**8
    missing = manifest.missing_nodes(10**9, 5 * block, 6 * block)
    assert len(missing) == len(set(missing)) <= 2 * 11 and min(level for level, _ in missing) == 8
    assert manifest.missing_nodes(1, 0, 1) == []
    assert manifest.missing_nodes(5, 1, 4) == [(0, 0), (0, 4)]


def test_odd_rows(spark):
    # Rows made up for the test: no ids, a repeated row, and one id with two texts.
    rows = [(None, None, None, None, None, 1, "t"), (1, "a", "en", 1, "x", 1, "t"), (1, "a", "en", 1, "x", 1, "t")]
    rows += [(1, "a", "en", 1, "y", 1, "t"), (2, "a", "en", 1, "", 1, "t"), (2**60 + 1, None, "en", 1, "z" * 10**6, 1, "t")]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest.build_manifest(docs)
    got = manifest.verify(made, docs).collect()
    assert len(got) == 6 and all(r.verified for r in got) and {r.doc_id for r in got} == {None, 1, 2, 2**60 + 1}
    lost = manifest.verify(made, docs.limit(0)).collect()
    assert len(lost) == 6 and not any(r.verified or r.folded_root for r in lost)
    assert manifest.verify(manifest.build_manifest(docs.limit(0)), docs).count() == 0
