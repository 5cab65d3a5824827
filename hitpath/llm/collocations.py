"""Frequent phrases whose words belong together, mined by partitions of the corpus.

A phrase found 30 times in the corpus is found at least 8 times in one of its quarters.
So the corpus is mined in a few shards, each completely and with a proportionally lower
support, and what is frequent in any shard is a candidate. All candidates are then
counted exactly over the whole corpus. A shard is every n-th part of the input, not a
task's share: tasks would be too many for a lower support to leave anything out.

Shards are mined for word pairs, by their hashes. A longer phrase is a candidate if all
its pairs are, which no frequent phrase fails. The candidates of all shards become a bit
map of fixed size; a full map lets more phrases through to the exact count, which goes by
their texts, and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitpath.llm import words
from hitpath.llm.storage import read_table, saved, ship_package

SHARDS = 4
#: The bit map of candidate pairs has 2 ** MAP_BITS bits, 16 MB.
MAP_BITS = 27
#: Bytes of text that a task takes at once; longer ones are cut between pieces.
CHUNK = 4 * 1024 * 1024

#: A language's phrases are ranked in so many groups before the best of each are ranked together.
RANKED_APART = 64

#: Phrases do not cross these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Every break becomes a line feed, a tab a space, and A-Z lower case.
_PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
_PLAIN = _PLAIN.lower()


def _parts(text: bytes, most: int) -> Iterator[bytes]:
    """A plain text in parts of about ``most`` bytes, cut at breaks alone."""
    at = 0
    while len(text) - at > most:
        cut = text.rfind(b"\n", at, at + most)
        if cut < 0:
            cut = text.find(b"\n", at + most)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def _chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK) -> Iterator[tuple[str, np.ndarray]]:
    """Languages and plain texts of theirs, in which single spaces and breaks part the words."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _parts((text.as_py() or "").encode().translate(_PLAIN), most):
                waiting[lang].append(part)
                size += len(part) + 1
                if size >= most:
                    yield from _joined(waiting)
                    waiting, size = defaultdict(list), 0
    yield from _joined(waiting)


def _joined(waiting: dict[str, list[bytes]]) -> Iterator[tuple[str, np.ndarray]]:
    for lang, parts in waiting.items():
        data = np.frombuffer(b"\n".join(parts), np.uint8)
        spaces = data == 32
        again = np.flatnonzero(spaces[1:] & spaces[:-1])
        yield lang, np.delete(data, again) if len(again) else data


class _Words:
    """Places of the words of a plain text and hashes of its neighbouring pairs."""

    def __init__(self, lang: str, data: np.ndarray):
        self.starts, self.ends = words.runs((data != 32) & (data != 10))
        hashes = words.hash_ranges(data, self.starts, self.ends)
        name = np.frombuffer(f"in {lang}".encode(), np.uint8)
        self.pairs = words.mix(words.sequence_hashes(hashes, 2) ^ words.hash_ranges(name, np.array([0]), np.array([len(name)])))
        gap = self.ends[:-1]
        #: Whether a word and the next belong to one piece.
        self.joined = (self.starts[1:] == gap + 1) & (data[gap] == 32)


def _mine(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the word pairs of a task's texts, and how often each occurs."""
    shard = TaskContext.get().partitionId() % shards
    for lang, data in _chunks(batches):
        found = _Words(lang, data)
        keys, counts = np.unique(found.pairs[found.joined], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), shard, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
            names=["shard", "pair", "n"],
        )


def _candidate_pairs(texts: DataFrame, support: int, shards: int) -> Broadcast:
    """The bit map of all pairs that are frequent in some shard."""
    mined = texts.mapInArrow(lambda batches: _mine(batches, shards), "shard int, pair bigint, n bigint")
    lowered = -(-support // shards)
    frequent = mined.groupBy("shard", "pair").agg(F.sum("n").alias("n")).where(F.col("n") >= lowered)
    place = F.shiftrightunsigned("pair", 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    rows = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    table = saved(rows, "candidate-pairs").toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of a text between the given places, as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    places = np.repeat((starts - offsets[:-1]).astype(np.int32), ends - starts)
    places += np.arange(offsets[-1], dtype=np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


def _count(batches: Iterator[pa.RecordBatch], candidates: Broadcast, longest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word and every candidate phrase; the empty phrase stands for all words."""
    bits = candidates.value
    for lang, data in _chunks(batches):
        found = _Words(lang, data)
        place = found.pairs >> np.uint64(64 - MAP_BITS)
        paired = found.joined & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1)
        totals = pa.array([""]), pa.array([len(found.starts)], pa.int64())
        counted = [totals]
        first = np.arange(len(found.starts))
        for length in range(1, longest + 1):
            phrases = pc.value_counts(_texts_at(data, found.starts[first], found.ends[first + length - 1]))
            counted.append((phrases.field("values"), phrases.field("counts")))
            first = first[first + length < len(found.starts)]
            first = first[paired[first + length - 1]]
        for phrases, counts in counted:
            langs = pa.array([lang]).take(pa.array(np.zeros(len(phrases), np.int32)))
            yield pa.RecordBatch.from_arrays([langs, phrases, counts], names=["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, support: int = 30, longest: int = 4, shards: int = SHARDS) -> DataFrame:
    """Stored ``lang, phrase, n``: exact counts of phrases of up to ``longest`` words.

    All phrases with ``support`` or more occurrences in their language are there, single
    words included, and an empty phrase with the number of all words. See
    :func:`collocations` for what counts as a word.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    candidates = _candidate_pairs(texts, support, shards)
    counts = texts.mapInArrow(
        lambda batches: _count(batches, candidates, longest), "lang string, phrase string, n bigint"
    )
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(total.where((F.col("n") >= support) | (F.col("phrase") == "")), "phrases")


def collocations(
    docs: DataFrame, support: int = 30, longest: int = 4, covered: int = 80, most: int = 2000, shards: int = SHARDS
) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a null text as
    empty, and other columns are ignored. Phrases have 2 to ``longest`` words, parted by
    spaces or tabs, with A-Z in lower case, and cross no ``BREAKS``. They are scored at
    their weakest cut: twice the occurrences ``a`` of the phrase over those of its two parts,
    ``l`` and ``r``, in millionths, rounded down. A phrase is left out if a longer one
    holds it and has at least ``covered`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of all
    words of the language. Equal scores are in order of ``a``, then of the phrase's bytes.
    """
    counts = frequent_phrases(docs, support, longest, shards)
    known = counts.where("phrase <> ''").withColumn("length", F.size(F.split("phrase", " ")))
    phrases = known.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length")

    parts = known.select("lang", F.col("phrase").alias("part"), "n")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', cut)")).join(parts, ["lang", "part"])
    cuts = cuts.withColumnRenamed("n", "l").withColumn("part", F.expr("substring_index(phrase, ' ', cut - length)"))
    cuts = cuts.join(parts, ["lang", "part"]).withColumnRenamed("n", "r")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = phrases.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, length - size + 1)"))).select(
        "lang", F.expr("array_join(slice(split(phrase, ' '), at, size), ' ')").alias("phrase"), "a"
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    hidden = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {covered} * CAST(a AS DECIMAL(20, 0))")
    left = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False)))

    order = F.desc("weakest.score"), F.desc("a"), F.asc("phrase")
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    words_of = counts.where("phrase = ''").select("lang", "n")
    return best.join(words_of, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
