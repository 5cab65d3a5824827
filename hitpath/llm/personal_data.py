"""Personal data in texts: sure patterns, and a segment model for looser layouts.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form. People write them in other ways, too: ``(555) 010 4477`` without
a country code, ``jo @ example.org``. Those are found by a semi-Markov conditional
random field. It looks at the few places of a text that hold digits or an ``@``,
scores every candidate segment there as a whole (how many digits in which groups,
which separators, a valid check digit, a word such as "call" before it), and a
dynamic programme over segments of bounded length picks boundaries and types
together. What no pattern found and the model is sure of is added. Only segments
whose digits could be personal data are scored, a block at a time, and only those that
beat plain text are kept, so that long tables of numbers need little time and memory.

The model is fitted once per driver on a few hundred made-up lines in which
personal data and similar-looking dates, prices and codes are known.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table
from hitpath.runtime import ship_package

KINDS = ("email", "ip", "card", "phone")
#: A segment of the model has at most this many tokens.
LONGEST = 24
#: Digits of a segment without ``@``, and the most groups that they may stand in.
FEWEST_DIGITS, MOST_DIGITS, MOST_GROUPS = 7, 19, 6
#: Segments whose features are held at a time.
BLOCK_SEGMENTS = 8192
#: By how much a segment must beat plain text, in log odds, to be reported.
MARGIN = 2.0

Span = tuple[int, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_INTERNATIONAL = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_GROUP = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_octet(part: str) -> bool:
    return len(short := part.lstrip("0")) <= 3 and int(short or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    low, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            low = domain.end()
            yield start, low
        at = text.find("@", max(at + 1, low))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".") if run[0].count(".") >= 3 else []
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(map(_is_octet, parts[i : i + 4])):
                yield start, end
            start = end + 1


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of what the patterns find, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *span) for span in _addresses(text)]
    for run in _DIGITS.finditer(text):
        digits = _NO_DIGIT.sub("", run[0]) if run.end() - run.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *run.span()))
    for run in _INTERNATIONAL.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", run[0])) <= 15:
            found.append((3, *run.span()))
    return found


# The segment model --------------------------------------------------------

_PLACE = re.compile(r"[0-9](?:[\x20().,/:-]{0,3}[0-9])++")
_AROUND_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20{0,2}\Z")
_AFTER_AT = re.compile(r"\x20{0,2}[A-Za-z0-9-]{1,63}(?:\x20?\.\x20?[A-Za-z0-9-]{1,63}){1,4}")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)
_CUES = {
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|fax|mobile|cell|dial|ring)\b[^0-9]{0,12}\Z"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit)\b[^0-9]{0,12}\Z"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address)\b[^0-9]{0,12}\Z"),
    "other": re.compile(r"(?i)(?:\b(?:isbn|order|invoice|version|date|total|price|no|id|page|part)\b[^0-9]{0,8}|[$€£#]\x20?)\Z"),
}
_LENGTHS = (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19)
_GROUPS = ("3-3-4", "1-3-3-4", "3-4", "3-3-3", "2-4-4", "4-4-4-4", "4-6-5", "4-2-2", "2-2-4", "3-1-2-6-1")
_LENGTH_FLAGS = {n: [n == m for m in _LENGTHS] for n in range(MOST_DIGITS + 1)}
_GROUP_FLAGS = {g: [g == h for h in _GROUPS] for g in _GROUPS}
_NO_LENGTH, _NO_GROUPS = [False] * len(_LENGTHS), [False] * len(_GROUPS)


class Place(NamedTuple):
    """Part of a text that may hold personal data, cut into tokens at ``bounds``."""

    text: str
    bounds: list[int]


def _gaps(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """What lies between the spans that patterns have ``taken``."""
    gaps, at = [], 0
    for _, start, end in sorted(taken, key=lambda span: span[1]):
        if start > at:
            gaps.append((at, start))
        at = max(at, end)
    return [*gaps, (at, len(text))]


def places(text: str, taken: list[Span]) -> Iterator[Place]:
    """Runs of digit groups and surroundings of ``@`` between the spans that patterns have taken."""
    found, gaps = [], _gaps(text, taken)
    for low, high in gaps:
        for run in _PLACE.finditer(text, low, high):
            if run.end() - run.start() >= 7:
                start = run.start()
                while start > low and text[start - 1] in "+(":
                    start -= 1
                found.append((start, run.end()))
    for low, high in gaps:
        at = text.find("@", low, high)
        while at >= 0:
            before, after = _AROUND_AT.search(text[max(low, at - 66) : at]), _AFTER_AT.match(text, at + 1, high)
            if before and after:
                found.append((at - len(before[0]), after.end()))
            at = text.find("@", at + 1, high)
    for start, end in found:
        yield Place(text, [start, *(start + m.end() for m in _TOKEN.finditer(text[start:end]))])


def possible_segments(place: Place) -> Iterator[tuple[int, int]]:
    """First and last token of every segment whose characters may be personal data."""
    text, bounds = place.text, place.bounds
    sizes = [b - a if text[a] in "0123456789" else 0 for a, b in itertools.pairwise(bounds)]
    for first in range(len(sizes)):
        if not (text[bounds[first]].isalnum() or text[bounds[first]] in "+("):
            continue
        digits = groups = 0
        mail = False
        for last in range(first, min(len(sizes), first + LONGEST)):
            digits += sizes[last]
            groups += sizes[last] > 0
            mail = mail or text[bounds[last]] == "@"
            fits = FEWEST_DIGITS <= digits <= MOST_DIGITS and groups <= MOST_GROUPS
            if (mail or fits) and text[bounds[last + 1] - 1].isalnum():
                yield first, last + 1


def cues_before(text: str, start: int) -> list[bool]:
    """Which kinds of words stand right before a segment."""
    before = text[max(0, start - 24) : start]
    return [cue.search(before) is not None for cue in _CUES.values()]


def segment_features(place: Place, first: int, last: int, cues: list[bool]) -> list[float]:
    """What the model knows of the tokens ``first`` to ``last`` as one segment."""
    text, (start, end) = place.text, (place.bounds[first], place.bounds[last])
    span = text[start:end]
    groups = _GROUP.findall(span)
    digits = "".join(groups)
    mail = "@" in span
    shape = "-".join([str(len(g)) for g in groups])
    local, _, domain = span.partition("@")
    octets = len(groups) == 4 and all(map(_is_octet, groups)) and re.sub(r"[0-9\x20]", "", span) == "..."
    long = not mail and 16 <= len(digits) <= 19
    valid = long and passes_luhn(digits)
    return [
        1,
        mail and bool(local.strip()) and "." in domain and domain.rstrip()[-1].isalpha(),
        mail and " " in domain.strip().replace(" .", ".").replace(". ", "."),
        octets,
        not mail and not octets and "." in span,
        valid,
        long and not valid,
        "(" in span and re.match(r"\+?[0-9 ]*\([0-9]+\)", span) is not None,
        "," in span or "/" in span or ":" in span,
        len(groups) == 1,
        span.startswith(("0", "+")),
        len(digits) == 8 and re.search(r"(?:19|20)[0-9]{2}", span) is not None,
        *(_NO_LENGTH if mail else _LENGTH_FLAGS[len(digits)]),
        *(_NO_GROUPS if mail else _GROUP_FLAGS.get(shape, _NO_GROUPS)),
        *cues,
        start == place.bounds[0],
        end == place.bounds[-1],
    ]


class Candidates(NamedTuple):
    """Segments of a place that may be personal data, by last token."""

    tokens: int
    first: list[int]
    last: list[int]
    features: np.ndarray


def _scored(place: Place) -> Iterator[tuple[int, int, list[float]]]:
    for first, segments in itertools.groupby(possible_segments(place), lambda segment: segment[0]):
        cues = cues_before(place.text, place.bounds[first])
        for _, last in segments:
            yield first, last, segment_features(place, first, last, cues)


def _in_order(place: Place, found: Iterable[tuple[int, int, list[float]]]) -> Candidates | None:
    found = sorted(found, key=lambda segment: segment[1])
    if not found:
        return None
    first, last, features = zip(*found, strict=True)
    return Candidates(len(place.bounds) - 1, list(first), list(last), np.array(features, float))


def candidates(place: Place) -> Candidates | None:
    """All segments of a place that may be personal data."""
    return _in_order(place, _scored(place))


def promising(place: Place, weights: np.ndarray, margin: float = MARGIN) -> Candidates | None:
    """The candidates that beat plain text; no others can be part of the best segmentation."""
    kept: list[tuple[int, int, list[float]]] = []
    for block in itertools.batched(_scored(place), BLOCK_SEGMENTS):
        good = (np.array([features for _, _, features in block], float) @ weights).max(axis=1) > margin
        kept += itertools.compress(block, good.tolist())
    return _in_order(place, kept)


def best_segments(found: Candidates, weights: np.ndarray, margin: float = MARGIN) -> list[Span]:
    """The most probable segmentation: ``(kind, first token, last token)`` of each entity."""
    scores = found.features @ weights - margin
    kinds, scores = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
    best, choice, at = [0.0] * (found.tokens + 1), [-1] * (found.tokens + 1), 0
    for end in range(1, found.tokens + 1):
        best[end] = best[end - 1]
        while at < len(scores) and found.last[at] == end:
            if best[found.first[at]] + scores[at] > best[end]:
                best[end], choice[end] = best[found.first[at]] + scores[at], at
            at += 1
    spans, end = [], found.tokens
    while end:
        k = choice[end]
        if k >= 0:
            spans.append((kinds[k], found.first[k], end))
        end = found.first[k] if k >= 0 else end - 1
    return spans[::-1]


def _gradient(found: Candidates, gold: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of the log likelihood of one place; ``gold`` marks the true segments and kinds."""
    scores = found.features @ weights
    whole = np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.zeros(found.tokens + 1), np.zeros(found.tokens + 1)
    at = 0
    for end in range(1, found.tokens + 1):
        total = ahead[end - 1]
        while at < len(whole) and found.last[at] == end:
            total = np.logaddexp(total, ahead[found.first[at]] + whole[at])
            at += 1
        ahead[end] = total
    starts = np.argsort([-f for f in found.first], kind="stable").tolist()
    at = 0
    for start in range(found.tokens - 1, -1, -1):
        total = back[start + 1]
        while at < len(starts) and found.first[starts[at]] == start:
            total = np.logaddexp(total, back[found.last[starts[at]]] + whole[starts[at]])
            at += 1
        back[start] = total
    expected = np.exp(ahead[found.first][:, None] + scores + back[found.last][:, None] - ahead[-1])
    return found.features.T @ (gold - expected)


def fit_weights(examples: list[tuple[str, list[Span]]], turns: int = 60, penalty: float = 0.02) -> np.ndarray:
    """Fit the model to texts whose personal data is given as ``(kind, start, end)``."""
    data = []
    for text, spans in examples:
        for place in places(text, []):
            if (found := candidates(place)) is not None:
                ends = zip(found.first, found.last, strict=True)
                gold = np.array([[(k, place.bounds[i], place.bounds[j]) in spans for k in range(4)] for i, j in ends])
                data.append((found, gold.astype(float)))
    weights = np.zeros((data[0][0].features.shape[1], len(KINDS)))
    speed = np.full_like(weights, 1e-8)
    for _ in range(turns):
        step = sum(_gradient(found, gold, weights) for found, gold in data) - penalty * len(data) * weights / 10
        speed += step**2
        weights = weights + step / np.sqrt(speed)
    return weights


def example_lines(count: int = 360, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Made-up lines with personal data in loose layouts and with look-alikes."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(3, 9)))

    def card(join: str) -> str:
        body = draw.choice("45") + number(14)
        digits = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return join.join(digits[i : i + 4] for i in range(0, 16, 4))

    octet = lambda: str(draw.randrange(256))
    makers: list[tuple[int | None, Callable[[], str]]] = [
        (0, lambda: f"{word()}{draw.choice([' @ ', ' @', '@ '])}{word()}.{draw.choice(['com', 'org', 'net'])}"),
        (0, lambda: f"{word()}.{word()} @ {word()}.{word()}.com"),
        (1, lambda: draw.choice([" . ", ". ", " ."]).join(octet() for _ in range(4))),
        (2, lambda: card(draw.choice(["  ", ".", "/", " - "]))),
        (3, lambda: f"({number(3)}) {number(3)}{draw.choice('- ')}{number(4)}"),
        (3, lambda: draw.choice("-. ").join((number(3), number(3), number(4)))),
        (3, lambda: f"1-{number(3)}-{number(3)}-{number(4)}"),
        (3, lambda: f"0{number(2)} {number(4)} {number(4)}"),
        (None, lambda: f"{draw.randrange(1900, 2030)}-{draw.randrange(10, 13)}-{draw.randrange(10, 29)}"),
        (None, lambda: f"{draw.randrange(10, 29)}.{draw.randrange(10, 13)}.{draw.randrange(1900, 2030)}"),
        (None, lambda: f"{draw.randrange(10, 29)}/{draw.randrange(10, 13)}/20{number(2)} {number(2)}:{number(2)}:{number(2)}"),
        (None, lambda: f"{draw.randrange(1, 999)},{number(3)},{number(3)}"),
        (None, lambda: f"{number(draw.randrange(7, 20))}"),
        (None, lambda: f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}"),
        (None, lambda: f"{draw.randrange(1900, 1999)}-{draw.randrange(2000, 2030)}"),
        (None, lambda: " ".join(number(draw.randrange(1, 4)) for _ in range(draw.randrange(4, 12)))),
        (None, lambda: f"{number(draw.randrange(1, 5))}.{number(draw.randrange(6, 12))}"),
        (None, lambda: f"{number(4)} {number(4)} {number(4)} {number(3)}{draw.choice('0123456789')}"),
    ]
    cues = {0: ["mail ", "write to "], 1: ["ip ", "host "], 2: ["card ", "visa "], 3: ["call ", "tel. ", "phone: "]}
    lines = []
    for i in range(count):
        kind, make = makers[i % len(makers)]
        cue = draw.choice(cues.get(kind, ["order ", "total $", "isbn ", "no. "])) if draw.random() < 0.4 else ""
        start, item = f"{word()} {word()} {cue}", make()
        digits = _NO_DIGIT.sub("", item)
        if kind is None and len(digits) >= 16 and passes_luhn(digits):
            continue
        spans = [] if kind is None else [(kind, len(start), len(start) + len(item))]
        lines.append((f"{start}{item} {word()}", spans))
    return lines


@functools.cache
def default_weights() -> np.ndarray:
    return fit_weights(example_lines())


def model_spans(text: str, taken: list[Span], weights: np.ndarray) -> list[Span]:
    """What the segment model adds to the spans that patterns have ``taken``."""
    added: list[tuple[int, int, int]] = []  # start, end and kind, by start
    for place in places(text, taken):
        if (found := promising(place, weights)) is not None:
            for kind, first, last in best_segments(found, weights):
                start, end = place.bounds[first], place.bounds[last]
                at = bisect(added, (start,))
                if (at == 0 or added[at - 1][1] <= start) and (at == len(added) or end <= added[at][0]):
                    added.insert(at, (start, end, kind))
    return [(kind, start, end) for start, end, kind in added]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_email, n_ip, n_card, n_phone``, what the patterns
    found; ``base_sha256`` of those spans, written ``kind:start:end`` by kind and
    start (code points, end exclusive); ``spans`` with those that the model adds;
    and ``n_added``. Null and empty texts hold none. Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    weights = default_weights() if weights is None else weights
    key = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cell in batch.column(1):
                text = cell.as_py() or ""
                base = pattern_spans(text)
                added = model_spans(text, base, weights)
                counts = [sum(span[0] == kind for span in base) for kind in range(4)]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append((*counts, digest, _joined(sorted(base + added)), len(added)))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        search,
        f"doc_id {key}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string, n_added bigint",
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in ``documents``."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
