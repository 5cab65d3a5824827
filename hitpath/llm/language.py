"""Language identification in two steps: the family, then the language in it.

Letter sequences of a text are counted in a fixed number of hashed columns. Linear
support vector machines vote one against one, first between language families and
then between the languages of the winning family, so close languages are told
apart by a model that only ever saw the two of them.

The machines are fitted on the driver from a bounded sample of labelled texts,
spread evenly over the languages; every text is then classified where it lies.
"""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table, ship_package

#: Families of common languages by ISO code; others form a family of their own.
FAMILIES = {
    "germanic": "af da de en fy is nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

COLUMNS = 4096
#: Labelled texts per language that the machines are fitted on, about.
SAMPLE = 400
UNDETERMINED = "und"
#: Texts in a taught language hardly ever score less.
LEAST_SCORE = 0.55
_CHARS = 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(64 - COLUMNS.bit_length() + 1)


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_counts(text: str | None) -> np.ndarray | None:
    """Unit vector of a text's hashed letter pairs and triples; None without letters.

    Letters are compared in lower case, and anything between words is one space.
    """
    total, any_letter = np.zeros(COLUMNS), False
    for start in range(0, len(text or ""), _CHARS):
        codes = np.frombuffer(text[start : start + _CHARS].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter()[codes]
        any_letter |= bool(letter.any())
        codes = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
        pairs = codes[:-1] * _FACTORS[0] + codes[1:] * _FACTORS[1]
        triples = pairs[:-1] + codes[2:] * _FACTORS[2]
        for found in (pairs, triples):
            total += np.bincount((found >> _SHIFT).view(np.int64), minlength=COLUMNS)
    if not any_letter:
        return None
    total = np.sqrt(total)
    return total / np.linalg.norm(total)


class Machine(NamedTuple):
    """One linear separator: positive scores mean ``first``, negative ``second``."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


class LanguageModel(NamedTuple):
    """One-against-one machines between families and within each family."""

    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def _fit_machine(first: str, second: str, x: np.ndarray, is_first: np.ndarray) -> Machine:
    """Squared hinge loss with an L2 penalty, by accelerated gradient steps."""
    y = np.where(is_first, 1.0, -1.0)
    share = np.where(is_first, 0.5 / max(1, is_first.sum()), 0.5 / max(1, (~is_first).sum()))
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty, step = 1e-4, 1 / 4.1
    weights = ahead = np.zeros(x.shape[1])
    for turn in range(300):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        now = ahead - step * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead = now + turn / (turn + 3) * (now - weights)
        weights = now
    return Machine(first, second, weights[:-1].astype(np.float32), float(weights[-1]))


def fit_model(x: np.ndarray, languages: list[str], family: dict[str, str] = FAMILY) -> LanguageModel:
    """Fit all machines on rows of ``x`` and the language of each."""
    labels = np.array(languages, dtype=object)
    groups: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        groups.setdefault(family.get(language, language), []).append(language)
    of_family = np.array([family.get(language, language) for language in languages], dtype=object)

    def against(names: list[str], of: np.ndarray) -> list[Machine]:
        return [
            _fit_machine(a, b, x[rows := (of == a) | (of == b)], of[rows] == a) for a, b in combinations(names, 2)
        ]

    return LanguageModel(groups, against(sorted(groups), of_family), {g: against(n, labels) for g, n in groups.items()})


def _winner(names: list[str], machines: list[Machine], counts: np.ndarray) -> tuple[str, float]:
    """The name with most votes, then the widest margins; and its weakest duel, from 0 to 1."""
    votes, margins, weakest = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
    for machine in machines:
        score = float(counts @ machine.weights) + machine.offset
        votes[machine.first if score >= 0 else machine.second] += 1
        for name, margin in ((machine.first, score), (machine.second, -score)):
            margins[name] += margin
            weakest[name] = min(weakest[name], 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50))))
    best = max(sorted(names), key=lambda name: (votes[name], margins[name]))
    return best, weakest[best]


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Language and score of a text; ``und`` and 0 without letters or languages."""
    counts = letter_counts(text)
    if counts is None or not model.families:
        return UNDETERMINED, 0.0
    family, sure = _winner(list(model.families), model.between, counts)
    language, surer = _winner(model.families[family], model.within[family], counts)
    return language, min(sure, surer)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(label.as_py(), letter_counts(text.as_py())) for label, text in zip(*batch.columns, strict=True)]
        rows = [(label, counts.astype(np.float32).tobytes()) for label, counts in rows if counts is not None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
            names=["lang", "counts"],
        )


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` texts of each language are used, chosen by a hash of
    ``doc_id``; all of a language that has fewer. Only their letter counts reach
    the driver. Rows without a language or letters teach nothing.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select(
        F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang"
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    chance = F.lit(0.0)
    for row in labelled.groupBy("lang").count().collect():
        chance = F.when(F.col("lang") == row["lang"], sample / row["count"]).otherwise(chance)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    rows = labelled.where(draw < chance).select("lang", "text").mapInArrow(_counted, "lang string, counts binary")
    rows = sorted((r["lang"], bytes(r["counts"])) for r in rows.collect())
    if not rows:
        return LanguageModel({}, [], {})
    x = np.stack([np.frombuffer(counts, np.float32) for _, counts in rows]).astype(np.float64)
    return fit_model(x, [lang for lang, _ in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``doc_id, text`` of every row.

    Texts that are null or hold no letter are ``und`` with a score of 0. The whole
    text counts. Repeated rows stay. Returns ``doc_id, text, lang_pred, score``.
    """
    ship_package(docs.sparkSession)

    @F.udf("struct<lang_pred: string, score: double>", useArrow=True)
    def guess(text: str) -> tuple[str, float]:
        return predict(model, text)

    found = docs.select("doc_id", "text", guess(F.col("text").cast("string")).alias("g"))
    return found.select("doc_id", "text", "g.lang_pred", "g.score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def in_a_known_language(
    docs: DataFrame, labelled: DataFrame, languages: Collection[str] | None = None, least_score: float = LEAST_SCORE
) -> DataFrame:
    """Rows of ``docs`` whose text is in one of ``languages``, by default all that ``labelled`` teaches.

    Texts without letters go, and so do those with a score below ``least_score``, which
    are most likely in a language that was not taught. All columns stay. If ``labelled``
    teaches no language, every text with a letter stays.
    """
    ship_package(docs.sparkSession)
    model = learn(labelled.where(~held_out(F.col("doc_id"))))

    @F.udf("boolean", useArrow=True)
    def stays(text: str) -> bool:
        if not model.families:
            return letter_counts(text) is not None
        language, score = predict(model, text)
        return language != UNDETERMINED and bool(score >= least_score) and (languages is None or language in languages)

    return docs.where(stays(F.col("text").cast("string")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of ``documents``, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
