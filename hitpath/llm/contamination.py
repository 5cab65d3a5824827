"""Benchmark questions inside training texts, also with other numbers and names.

A text's words are made canonical: numbers, units after numbers and names become
typed placeholders, all else lower case. Windows of successive words are hashed,
and windows of texts join windows of benchmark items by hash. The values behind
the placeholders are then compared along each alignment of a text and an item: a
copied window has the same values, a question with new parameters replaces each value
by one other value throughout, and anything else only shares a sentence frame by chance.
An ordinary text can share one frame of an item with other values, too, so a question
with new parameters must hold at least half the item; of a copy, one window is enough.
Windows of mostly numbers and names have no frame to go by; only exact copies count there.
Items too short for a window, or of numbers alone, are found where they fill a whole line.

Texts are hashed where they lie. Before the join, a bit map of fixed size, built from
the benchmark's windows, removes almost every window that cannot join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm import words
from hitpath.llm.members import without
from hitpath.llm.storage import read_table, saved, ship_package

#: Words in a window; a shorter item is one window of all its words.
WIDTH = 10
#: Items with fewer words are too short to be told from ordinary text inside a line.
SHORTEST = 5
#: Least share of an item's windows in a text that has no window with the item's own values.
LEAST_COVERAGE = 0.5
_MAP_BITS = 23

#: Words that are units when they follow a number.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms
ton tons tonnes ounce ounces oz pound pounds lb lbs ml l litre litres liter liters gallon gallons
s second seconds minute minutes min hour hours h day days week weeks month months year years
dollar dollars cent cents euro euros usd eur gbp percent degree degrees celsius fahrenheit
mph kmh watt watts volt volts joule joules newton newtons hz khz mhz ghz kb mb gb tb
""".split()

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = words.mix(np.arange(1, 5, dtype=np.uint64))


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_DIGIT, _UPPER, _LOWER = _table((48, 57)), _table((65, 90)), _table((97, 122), (128, 255))
_WORD = _DIGIT | _UPPER | _LOWER
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:;\n\"", np.uint8))


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return words.hash_ranges(np.frombuffer(data.lower(), np.uint8), starts, ends)


_UNIT_HASHES = {int(_hash_words(u.encode(), np.array([0]), np.array([len(u)]))[0]) for u in UNITS}


class Canonical(NamedTuple):
    """A text's canonical words: hash and kind of each, and where it stood.

    ``originals`` are the hashes of what the text says, without placeholders.
    """

    data: bytes
    hashes: np.ndarray
    originals: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def canonical_words(text: str | None) -> Canonical:
    """Replace numbers, units and names of a text by placeholders.

    A number is a word that starts with a digit, with points and commas between
    digits. A name is a capitalised word inside a sentence; names in a row are one.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    inside = _WORD[codes]
    # Typographic quotes, dashes and spaces: U+2000 to U+203F and U+0080 to U+00BF.
    for at in np.flatnonzero((codes[:-2] == 0xE2) & (codes[1:-1] == 0x80)):
        inside[at : at + 3] = False
    latin = np.flatnonzero(codes[:-1] == 0xC2)
    inside[latin] = inside[latin + 1] = False
    if len(codes) > 2:
        digit = _DIGIT[codes]
        inside[1:-1] |= ((codes[1:-1] == 46) | (codes[1:-1] == 44)) & digit[:-2] & digit[2:]
    starts, ends = words.runs(inside)
    hashes = originals = _hash_words(data, starts, ends)
    kinds = np.zeros(len(starts), np.int8)
    if len(starts):
        kinds[_DIGIT[codes[starts]]] = _NUMBER
        after_number = np.concatenate(([False], kinds[:-1] == _NUMBER))
        maybe = np.flatnonzero(after_number & (kinds == _LITERAL))
        kinds[[i for i in maybe if int(hashes[i]) in _UNIT_HASHES]] = _UNIT
        stops = np.concatenate(([0], np.cumsum(_STOP[codes])))
        within = np.concatenate(([False], stops[starts[1:]] == stops[ends[:-1]]))
        second = codes[np.minimum(starts + 1, len(codes) - 1)]
        kinds[within & _UPPER[codes[starts]] & _LOWER[second] & (ends - starts > 1)] = _NAME
        hashes = np.where(kinds > _LITERAL, _PLACEHOLDERS[kinds], originals)
        again = np.concatenate(([False], (kinds[1:] == _NAME) & (kinds[:-1] == _NAME)))
        first = np.flatnonzero(~again)
        if again.any():
            nth = np.arange(len(again)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
            originals = np.add.reduceat(np.where(again, words.mix(originals + nth.astype(np.uint64)), originals), first)
        ends = ends[np.append(first[1:], len(again)) - 1]
        hashes, kinds, starts = hashes[first], kinds[first], starts[first]
    return Canonical(data, hashes, originals, kinds, starts, ends)


def windows(found: Canonical, width: int, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, list[str]]]:
    """Hash, position and placeholder values of each window of ``width`` words.

    Windows with fewer literal words than placeholders would match any list of
    numbers or names, so they are hashed with their original words and have no
    placeholder values. Windows of nothing but numbers and units are left out,
    since tables and countings hold the same ones by chance. With ``wanted``, a
    bit map, only windows that it may hold are given.
    """
    hashes = words.mix(words.sequence_hashes(found.hashes, width) + np.uint64(width))
    if not len(hashes):
        return
    literal = np.concatenate(([0], np.cumsum(found.kinds == _LITERAL)))
    words_or_names = np.concatenate(([0], np.cumsum((found.kinds == _LITERAL) | (found.kinds == _NAME))))
    framed = 2 * (literal[width:] - literal[:-width]) >= width
    exact = np.flatnonzero(~framed & (words_or_names[width:] > words_or_names[:-width]))
    hashes[exact] = words.mix(words.sequence_hashes(found.originals, width, exact) + np.uint64(width))
    good = framed.copy()
    good[exact] = True
    if wanted is not None:
        good &= wanted[hashes >> np.uint64(64 - _MAP_BITS)]
    for at in np.flatnonzero(good).tolist():
        slots = np.flatnonzero(found.kinds[at : at + width] > _LITERAL) + at if framed[at] else []
        values = [found.data[found.starts[i] : found.ends[i]].decode("utf-8", "replace").lower() for i in slots]
        yield int(hashes[at].view(np.int64)), at, values


def whole_lines(found: Canonical, sizes: list[int], wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int]]:
    """Size, hash and position of each line of so many words, and of the whole text.

    Letter case, spacing and marks at the end don't count, all other characters do.
    """
    if not sizes or not len(found.starts):
        return
    line = np.cumsum(np.frombuffer(found.data, np.uint8) == 10)[found.starts]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    counts = np.diff(np.append(first, len(line)))
    good = np.isin(counts, sizes)
    spans = []
    for at, size in zip(first[good].tolist(), counts[good].tolist(), strict=True):
        low, high = found.data.rfind(b"\n", 0, found.starts[at]) + 1, found.data.find(b"\n", found.starts[at])
        spans.append((size, at, found.data[low : high if high >= 0 else None]))
    if len(first) > 1 and len(line) in sizes:
        spans.append((len(line), 0, found.data))
    for size, at, span in spans:
        plain = b" ".join(span.lower().split()).rstrip(b" .?!:;")
        code = int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "big")
        if wanted is None or wanted[code >> (64 - _MAP_BITS)]:
            yield size, code - (code >> 63 << 64), at


def _item_windows(found: Canonical, width: int) -> Iterator[tuple[int, int, int, list[str]]]:
    """Width and windows of an item; one that has none is a whole line, with its size below zero as width."""
    size, some = len(found.hashes), False
    for row in windows(found, min(width, size)) if size >= SHORTEST else ():
        some = True
        yield min(width, size), *row
    if not some and size > 1:
        *_, (_, code, at) = whole_lines(found, [size])
        yield -size, code, at, []


def _text_windows(found: Canonical, widths: list[int], wanted: np.ndarray) -> Iterator[tuple[int, int, int, list[str]]]:
    """The same of a text, for all ``widths`` that items have."""
    for width in widths:
        if width > 0:
            for row in windows(found, width, wanted):
                yield width, *row
    for size, code, at in whole_lines(found, [-width for width in widths if width < 0], wanted):
        yield -size, code, at, []


def _windows_of(texts: DataFrame, widths: list[int] | None, width: int, wanted: np.ndarray | None) -> DataFrame:
    """``id, hash, at, slots`` (and ``words``, the text's length) of every window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*batch.columns, strict=True):
                found = canonical_words(text.as_py())
                mine = _item_windows(found, width) if widths is None else _text_windows(found, widths, wanted)
                rows += [(key.as_py(), len(found.hashes), *row) for row in mine]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["id", "words", "width", "hash", "at", "slots"],
            )

    schema = "id bigint, words bigint, width int, hash bigint, at bigint, slots array<string>"
    return texts.mapInArrow(cut, schema)


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """Which leading bits occur among ``hash``; at most 2**23 bits, whatever the input."""
    place = F.shiftrightunsigned("hash", 64 - _MAP_BITS)
    parts = hashes.groupBy(F.shiftright(place, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _MAP_BITS}) & 63 AS int))")).alias("bits")
    )
    found = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    for row in parts.collect():
        found[row["part"]] = row["bits"]
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Benchmark items that occur in ``docs``, in part or whole, as they are or re-parameterised.

    ``docs`` has ``doc_id`` (bigint) and ``text``, ``benchmark`` ``item_id`` (bigint)
    and ``text``. Returns one row for each document and item: ``doc_id``,
    ``item_id``, ``n_windows`` of the item found, ``coverage`` (their share of all
    its windows) and ``reparameterised`` (no alignment has all the same values).
    A find without any of the item's own values counts from ``LEAST_COVERAGE`` on.
    Null, empty and clean texts give no rows, nor do rows without an id; repeated
    rows count once. Items with fewer than five words, or of numbers and units alone,
    count where they fill a line or the whole text; those of one word are not looked for.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text")
    )
    known = saved(_windows_of(items, None, width, None), "benchmark-windows")
    widths = sorted(row["width"] for row in known.select("width").distinct().collect())
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text")
    )
    seen = _windows_of(texts, widths, width, _bit_map(known))
    met = seen.select(F.col("id").alias("doc_id"), "hash", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots")).join(
        known.select(
            F.col("id").alias("item_id"), "hash", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"),
            F.when(F.col("width") < 0, 1).otherwise(F.col("words") - F.col("width") + 1).alias("item_windows"),
        ),
        "hash",
    )
    pairs = F.arrays_zip(F.col("item_slots").alias("was"), F.col("doc_slots").alias("is"))
    aligned = (
        met.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set(F.struct("item_at", pairs.alias("pairs"))).alias("met"),
            F.max("item_windows").alias("item_windows"),
        )
        .withColumn("pairs", F.array_distinct(F.flatten("met.pairs")))
    )
    # Values of the item that the text replaces by several; mostly there are none.
    split = F.when(
        F.size(F.array_distinct("pairs.was")) < F.size("pairs"),
        F.filter("pairs", lambda p: F.exists("pairs", lambda q: (q["was"] == p["was"]) & (q["is"] != p["is"])))["was"],
    ).otherwise(F.array().cast("array<string>"))
    same = lambda window: F.forall(window["pairs"], lambda p: p["was"] == p["is"])
    replaced = lambda window: ~F.arrays_overlap(window["pairs"]["was"], F.col("split"))
    return (
        aligned.withColumn("split", split)
        .withColumn("found", F.filter("met", lambda window: same(window) | replaced(window))["item_at"])
        .where(F.size("found") > 0)
        .withColumn("changed", F.exists("pairs", lambda p: p["was"] != p["is"]))
        .withColumn("copied", F.exists("met", same))
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).cast("bigint").alias("n_windows"),
            F.max("item_windows").alias("item_windows"),
            F.min("changed").alias("reparameterised"),
            F.max("copied").alias("copied"),
        )
        .withColumn("coverage", F.col("n_windows") / F.col("item_windows"))
        .where(F.col("copied") | (F.col("coverage") >= LEAST_COVERAGE))
        .select("doc_id", "item_id", "n_windows", "coverage", "reparameterised")
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` in which no benchmark item was found, with all their columns."""
    found = saved(find_contamination(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return without(docs, found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
