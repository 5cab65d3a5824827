"""BPE encoding and decoding with a tokenizer file, by the last token of every prefix.

Merging pairs of a text by rank leaves one token sequence, and cutting that sequence
anywhere leaves the sequence of the shorter text. So every prefix of a piece has one
last token. An automaton over all tokens reports those that end at a byte, which are
the suffixes of that prefix; the last token is the one that may follow the last token
of what lies before it. Two tokens may be neighbours if merging their joined bytes
gives the same two tokens again. One pass stores the last token of every prefix, and
following them back from the end gives the ids. The time grows with the length of a
piece, however long it is.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.byte_pairs import PIECES
from hitpath.llm.storage import read_table, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
#: No piece crosses a single space between two words: texts are cut before it.
SPANS = re.compile(r"(?<=\S)(?= \S)")
#: Spans up to this many characters are remembered, and so many of them.
SPAN_CHARS = 64
REMEMBERED = 1 << 19
#: Rows whose ids are held at once in a task.
ROWS = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level tokenizer file.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Remembered(dict):
    """Results of a function of short strings, emptied when it is full."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, span: str) -> bytes:
        result = self._function(span)
        if len(span) <= SPAN_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[span] = result
        return result


class PrefixEncoder:
    """Encoder and decoder of a byte-level BPE tokenizer file.

    Strings of added tokens, such as ``<|endoftext|>``, become their own ids wherever
    they stand in a text. Settings for truncation and padding are not used.
    """

    def __init__(self, settings: dict):
        letters = byte_letters()
        vocabulary = settings["model"]["vocab"]
        as_bytes = {name: bytes(letters[c] for c in name) for name in vocabulary}
        self._tokens = {number: as_bytes[name] for name, number in vocabulary.items()}
        self._single = {as_bytes[name][0]: number for name, number in vocabulary.items() if len(as_bytes[name]) == 1}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in settings["model"]["merges"])
        parts = ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs)
        self._merges, self._made = {}, {}
        for rank, (left, right, merged) in enumerate(parts):
            self._merges[left, right] = rank, merged
            self._made[merged] = rank, left, right
        # A match is a token, its length and what is known of the tokens that may follow it.
        self._automaton = ahocorasick.Automaton()
        for number, token in self._tokens.items():
            self._automaton.add_word(token.decode("latin-1"), (number, len(token), {}))
        self._automaton.make_automaton()
        self._pieces = regex.compile(PIECES)
        self._edges = functools.cache(self._edge)
        self._whole = functools.cache(lambda token: self.merge(self._tokens[token]) == [token])
        self._start, self._answers = (-1, 0, {}), 0
        self._remembered_pieces = _Remembered(self.encode_piece)
        self._remembered_spans = _Remembered(self._encode_span)

        self._added = {token["content"]: token["id"] for token in settings.get("added_tokens") or []}
        self._tokens |= {number: content.encode() for content, number in self._added.items()}
        self._packed = {number: number.to_bytes(4, "little") for number in self._tokens}
        names = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._parts = re.compile(f"({'|'.join(names)})") if names else None

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours in the order of the merge list; only used on single tokens."""
        ids = [self._single[byte] for byte in data]
        while True:
            found = [(*self._merges[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self._merges]
            if not found:
                return ids
            _, merged, at = min(found, key=lambda f: (f[0], f[2]))
            ids[at : at + 2] = [merged]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at an edge of a token while it is merged, from a byte to the token.

        Each comes with the rank of the merge that takes it up. ``side`` is 1 for the
        left edge and 2 for the right one.
        """
        steps, taken = [], math.inf
        while True:
            steps.append((token, taken))
            if token not in self._made:
                return steps[::-1]
            taken, token = self._made[token][0], self._made[token][side]

    def _may_follow(self, before: tuple[int, int, dict[int, bool]], token: int) -> bool:
        """Whether a token may follow another one; the answer is kept with that one."""
        if self._answers >= REMEMBERED:
            for _, _, followers in (self._start, *self._automaton.values()):
                followers.clear()
            self._answers = 0
        self._answers += 1
        fits = before[2][token] = self._stays_apart(before[0], token)
        return fits

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``, or start a piece if that is -1.

        It may not if two neighbours at the joint have a merge that comes before those
        that take them up on their own sides. Of equal merges the one further left comes first.
        """
        if left < 0 or not self._whole(right):
            return self._whole(right)
        one, two = self._edges(left, 2), self._edges(right, 1)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = one[i], two[j]
            merge = self._merges.get((a, b))
            if merge and merge[0] < a_taken and merge[0] <= b_taken:
                return False
            if a_taken == b_taken == math.inf:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece, each as four bytes."""
        data = piece.encode().decode("latin-1")
        # Entry i is for the prefix that ends with byte i; the last one, -1, for the empty prefix.
        last = [None] * (len(data) + 1)
        last[-1] = self._start
        for end, match in self._automaton.iter(data):
            if last[end] is None:
                token, length, _ = match
                before = last[end - length]
                if before is not None:
                    fits = before[2].get(token)
                    if fits is None:
                        fits = self._may_follow(before, token)
                    if fits:
                        last[end] = match
        packed, end = [], len(data) - 1
        while end >= 0:
            if last[end] is None:
                raise ValueError("the tokenizer file lacks single bytes of this text")
            token, length, _ = last[end]
            packed.append(self._packed[token])
            end -= length
        return b"".join(reversed(packed))

    def _encode_span(self, span: str) -> bytes:
        return b"".join(map(self._remembered_pieces.__getitem__, self._pieces.findall(span)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = self._parts.split(text) if self._parts else [text]
        found = []
        for at, part in enumerate(parts):
            if at % 2:
                found.append(self._packed[self._added[part]])
            elif part:
                found += map(self._remembered_spans.__getitem__, SPANS.split(part))
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load(tokenizer_file: str) -> PrefixEncoder:
    """The encoder of a tokenizer file in JSON."""
    with open(tokenizer_file, encoding="utf-8") as settings:
        return PrefixEncoder(json.load(settings))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    coder = load(tokenizer_file)
    for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
        ids = [coder.encode(text.as_py() or "") for text in batch.column(1)]
        ends = np.cumsum([0, *map(len, ids)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                pa.array(list(map(coder.decode, ids)), pa.string()),
            ],
            names=["doc_id", "ids", "decoded"],
        )


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and decode the ids again.

    Returns ``doc_id``, ``ids`` and ``decoded`` for each row, repeated ones included. A
    null text counts as empty and has no ids. Texts are never cut, and other columns are
    ignored. ``tokenizer_file`` must be readable under the same path on every machine;
    by default it is the 50k file of the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _encode(batches, path), f"doc_id {kind}, ids array<int>, decoded string"
    )


def document_prefix_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of ``documents`` with digests of the ids and of the decoded texts."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
