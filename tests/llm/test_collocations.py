"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from hitpath.llm import collocations as c


def expected(rows, support: int, most: int = 2000) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            counts.update((lang, *found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= support}
    out = []
    for (lang, *held), a in phrases.items():
        cuts = [(counts[(lang, *held[:k])], counts[(lang, *held[k:])]) for k in range(1, len(held))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        inside = lambda longer: any(longer[i : i + len(held)] == held for i in range(len(longer)))
        if not any(
            other == lang and len(longer) > len(held) and 100 * b >= 80 * a and inside(longer)
            for (other, *longer), b in phrases.items()
        ):
            out.append((lang, -score, -a, " ".join(held).encode(), l, r))
    out.sort()
    ranks, table = Counter(), []
    for lang, score, a, phrase, l, r in out:
        ranks[lang] += 1
        if ranks[lang] <= most:
            table.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return table


SCHEMA = "lang string, text string, phrase string, n int"


@pytest.mark.parametrize("shards", [1, 4])
def test_phrases_equal_a_plain_count(spark, shards):
    # Texts drawn from a few words for the test, some joined often.
    draw = random.Random(9)
    vocabulary = ["The", "the", "new", "york", "é", "É", "of", "x\xa0y", "New  York", "in the\tend", "a", "b", "c"]
    rows = [
        (draw.choice(["en", "fr", None, "a b"]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", ". ", "\n"])
                                                    for _ in range(draw.randrange(60))))
        for _ in range(400)
    ]
    rows += [("en", None), ("en", ""), (None, " . "), ("en", "a a a a a a"), ("de", "selten")] + [("en", "New York of the end")] * 9
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(7)
    got = [tuple(row) for row in c.collocations(docs, support=12, shards=shards).orderBy("lang", "rank").collect()]
    want = expected(rows, 12)
    assert got == want and len(got) > 50
    few = c.collocations(docs, support=12, most=3, shards=shards).orderBy("lang", "rank").collect()
    assert [tuple(row) for row in few] == expected(rows, 12, 3)


def test_no_rows(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = "one two three. " * 50 + "four " * 100 + "! five"
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], names=["lang", "text"])
    chunks = [data.tobytes() for _, data in c._chunks(iter([batch]), 64)]
    assert len(chunks) >= 8 and max(map(len, chunks)) <= 600
    pieces = lambda t: [" ".join(p.split()) for p in re.split("[.!\n]", t) if p.strip()]
    assert pieces("\n".join(x.decode() for x in chunks)) == pieces(text)
