"""Byte-level BPE encoding and decoding with a rank file.

Token bytes are written as Latin-1 text, one character per byte, so an
Aho-Corasick trie over strings finds the longest token at any byte. The encoder
walks a piece from left to right: it takes the longest token that starts at the
current byte and may follow the previous token, and steps back when none can. Two tokens may be neighbours if merging
their joined bytes by rank gives the same two tokens; the answers are memoised.
A byte position has only one valid encoding of everything before it, so a
position that failed once is never tried again and the walk is linear in the
length of the piece. The result equals merging pairs in rank order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table, ship_package

#: How a text is cut into pieces that are encoded separately.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Entries kept of words and of neighbouring tokens. A full memo drops its newer half,
#: as frequent entries come early.
MEMO = 400_000
#: Marks for words met before; a word is remembered from its second time on.
SEEN = 1 << 22
#: Rows whose token ids are held at once in a task.
ROWS = 500
#: Words of more characters are encoded but not remembered.
MEMO_CHARS = 64


class BytePairs:
    """Encoder and decoder for a token list in which a token's place is its id."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self._pieces = regex.compile(pieces)
        self._memo: dict[str, tuple[int, ...]] = {}
        self._seen = bytearray(SEEN)
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        reached = {t: r for t, r in ranks.items() if self._merge(t) == [t]}
        self._reached = {token.decode("latin-1"): rank for token, rank in reached.items()}
        for token in self._reached:
            self._automaton.add_word(token)
        self._lengths = {rank: len(token) for token, rank in reached.items()}
        self._most = max(self._lengths.values(), default=0)
        self._shorter = {
            rank: next((reached[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in reached), None)
            for token, rank in reached.items()
        }

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge neighbours in rank order; only used on one or two tokens' bytes."""
        parts = [data[i : i + 1] for i in range(len(data))]
        get, none = self.ranks.get, len(self.ranks)
        ranks = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1], none)
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        _make_room(self._neighbours)
        pair = [self.tokens[left], self.tokens[right]]
        fits = self._neighbours[left, right] = self._merge(pair[0] + pair[1]) == pair
        return fits

    def _longest(self, text: str, at: int) -> int | None:
        """The longest token that starts at a byte of a piece."""
        ahead = text[at : at + self._most]
        length = self._automaton.longest_prefix(ahead)
        reached = self._reached
        while length:
            rank = reached.get(ahead[:length])
            if rank is not None:
                return rank
            length -= 1
        return None

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        text, lengths, known = piece.decode("latin-1"), self._lengths, self._neighbours
        size, ids, failed = len(text), [], set()
        at, last, token = 0, -1, self._longest(text, 0)
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if end not in failed:
                    fits = last < 0 or known.get((last, token))
                    if fits is None:
                        fits = self._may_follow(last, token)
                    if fits:
                        break
                token = self._shorter[token]
            if token is not None:
                ids.append(token)
                at, last = end, token
                token = self._longest(text, at) if at < size else None
            elif ids:
                failed.add(at)
                at -= lengths[last]
                token = self._shorter[ids.pop()]
                last = ids[-1] if ids else -1
            else:
                raise ValueError("the token list lacks single bytes of this text")
        return tuple(ids)

    def _encode_span(self, span: str) -> tuple[int, ...]:
        pieces = self._pieces.findall(span)
        return tuple(chain.from_iterable(self.encode_piece(piece.encode()) for piece in pieces))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.

        No piece spans a space that follows a word, so a word with the space
        before it is encoded on its own and remembered. Words that touch other
        white space are encoded together with it.
        """
        memo = self._memo
        words = text.split(" ")
        parts = list(map(memo.get, words))
        parts[0], at = None, 0
        while at < len(words):
            if parts[at] is None:
                word, end = words[at], at + 1
                if at == 0 or _touches_space(word):
                    while end < len(words) and _touches_space(words[end]):
                        end += 1
                span = " " * (at > 0) + " ".join(words[at:end])
                parts[at:end] = [self._encode_span(span), *[()] * (end - at - 1)]
                if at and end == at + 1 and len(word) <= MEMO_CHARS and not _touches_space(word):
                    slot = hash(word) % SEEN
                    if self._seen[slot]:
                        _make_room(memo)
                        memo[word] = parts[at]
                    self._seen[slot] = 1
            try:
                at = parts.index(None, at + 1)
            except ValueError:
                break
        return list(chain.from_iterable(parts))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _make_room(memo: dict) -> None:
    if len(memo) >= MEMO:
        while len(memo) > MEMO // 2:
            memo.popitem()


def _touches_space(word: str) -> bool:
    return not word or word[0].isspace() or word[-1].isspace()


@functools.lru_cache(maxsize=2)
def load(rank_file: str) -> BytePairs:
    """The encoder of a rank file: a base64 token and its rank on each line."""
    with open(rank_file, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in pairs})


def _encode(batches: Iterator[pa.RecordBatch], rank_file: str, digests: bool) -> Iterator[pa.RecordBatch]:
    coder = load(rank_file)
    parts = (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))
    for batch in parts:
        ids, counts, restored, id_digests, text_digests = [], [], [], [], []
        for text in batch.column(1):
            content = text.as_py() or ""
            found = coder.encode(content)
            counts.append(len(found))
            if digests:
                joined = ",".join(map(coder.names.__getitem__, found))
                id_digests.append(hashlib.sha256(joined.encode()).hexdigest())
                text_digests.append(hashlib.sha256(coder.decode(found)).hexdigest())
            else:
                ids.append(np.array(found, np.int32))
                restored.append(coder.decode(found) == content.encode())
        columns = [batch.column(0), pa.array(counts, pa.int64())]
        if digests:
            columns += [pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        else:
            columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
            names = ["doc_id", "n_tokens", "ids", "restored"]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def rank_file_path(rank_file: str | None) -> str:
    """``rank_file``, or the multilingual list of the folder TOKENIZER_DIR names."""
    return rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _texts(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``): ``doc_id, n_tokens, ids, restored``.

    ``restored`` tells whether the ids decode to the same text again. One row for each row, repeated ones included. A null text counts as empty and
    has no tokens. The rank file must be readable under the same path on every
    machine. No text is cut; special tokens are read as plain text.
    """
    path = rank_file_path(rank_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(
        lambda batches: _encode(batches, path, False), f"doc_id {kind}, n_tokens bigint, ids array<int>, restored boolean"
    )


def encoding_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every text and report digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the bytes the ids decode to). The ids stay
    in the task, so checking a corpus stores no token list.
    """
    path = rank_file_path(rank_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(
        lambda batches: _encode(batches, path, True),
        f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ``documents``, encoded and decoded again."""
    return encoding_digests(read_table(spark, tables_dir, "documents"))
