"""Encoding by the last token of every prefix, against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from hitpath.llm import prefix_tokens


@pytest.fixture(scope="module")
def coders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], prefix_tokens.TOKENIZER_FILE)
    return prefix_tokens.load(path), Tokenizer.from_file(path)


def ids_of(theirs: Tokenizer, text: str) -> list[int]:
    return theirs.encode(text, add_special_tokens=False).ids


def test_ids_and_texts_equal_those_of_the_library(coders):
    mine, theirs = coders
    draw = random.Random(5)
    letters = [*"aeiostrn", " ", "  ", "\n", "\t", "'s", "é", "ß", "中", "🙂", "٣", "12", ".", "\xa0", "\x1c", "\0"]
    letters += ["<|endoftext|>", "<|endof", "ing", "tion", " the"]
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(60)))
        ids = mine.encode(text)
        assert ids.tolist() == ids_of(theirs, text), repr(text)
        assert mine.decode(ids) == theirs.decode(ids.tolist(), skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ["ab" * 50_000, " " * 100_000, "aaaa\n" * 20_000, "é" * 50_000])
def test_long_pieces(coders, text):
    assert coders[0].encode(text).tolist() == ids_of(coders[1], text)


def test_a_full_memory_changes_nothing(coders, monkeypatch):
    monkeypatch.setattr(prefix_tokens, "REMEMBERED", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], prefix_tokens.TOKENIZER_FILE)
    text = "one two three four five six seven, one two three."
    assert prefix_tokens.load.__wrapped__(path).encode(text).tolist() == ids_of(coders[1], text)


def test_odd_rows(spark, coders):
    # Texts made up for the test; the other columns have names that the operator uses itself.
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, "one  two", None, 1), (3, "one  two", None, 1), (None, " ", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, ids int")
    coded = sorted(prefix_tokens.encode_and_decode(docs).collect(), key=lambda r: (r.doc_id or 0, r.decoded))
    assert [(r.doc_id, r.ids, r.decoded) for r in coded] == [
        (i, ids_of(coders[1], t), t) for i, t in [(None, " "), (1, ""), (2, ""), (3, "one  two"), (3, "one  two")]
    ]
    assert prefix_tokens.encode_and_decode(docs.limit(0)).count() == 0


def test_digests_of_a_table(spark, coders, tmp_path):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    one, two = prefix_tokens.document_prefix_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = ids_of(coders[1], "Some text.")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, len(ids), sha(",".join(map(str, ids))), sha("Some text."))
    assert tuple(two) == (2, 0, sha(""), sha(""))
