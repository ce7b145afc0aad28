"""Identify a text's language in two steps: first its family, then the language within the family.

Both steps are linear support vector machines over counts of letter triples, one for
each pair of classes, that vote. Separating whole families first leaves each
pairwise machine between close relatives a problem of its own.

Training takes a bounded sample of labelled texts; prediction runs over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns, text_of

FEATURES = 4096

#: Language families by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "indic": ["as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"],
}

#: Lower-case letters a-z and bytes beyond ASCII stay, everything else is a blank.
_LETTERS = np.where(arrays.ALNUM & (np.arange(256) > 57), np.arange(256), 32).astype(np.uint8)[arrays.LOWER]


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Letter triples of each text, hashed and counted, as rows of length 1; a few hundred texts at a time."""
    for piece in arrays.slices(column, 1 << 20):
        for first in range(0, piece.last - piece.first, 1024):
            offsets = piece.offsets[first:first + 1025]
            data = _LETTERS[piece.data[offsets[0]:offsets[-1]]].astype(np.uint32)
            count = len(offsets) - 1
            rows = np.repeat(np.arange(count, dtype=np.int32), np.diff(offsets))
            triples = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
            own = (rows[2:] == rows[:-2]) & ((data[:-2] != 32) | (data[1:-1] != 32))
            counts = np.bincount((rows[2:].astype(np.int64) * FEATURES + triples)[own], minlength=count * FEATURES).reshape(count, FEATURES)
            found = np.sqrt(counts, dtype=np.float32)
            yield found / np.maximum(np.sqrt((found ** 2).sum(axis=1, keepdims=True)), 1e-9)


def _machine(rows: np.ndarray, wanted: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; ``wanted`` is 1 or -1. Both classes count alike."""
    share = np.where(wanted > 0, 0.5 / max(1, (wanted > 0).sum()), 0.5 / max(1, (wanted < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient steps; rows have length 1, which bounds the curvature
        slack = np.maximum(0, 1 - wanted * (rows @ ahead)) * wanted * share
        new = ahead - (penalty * ahead - 2 * (slack @ rows)) / (2 + penalty)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


class Voters:
    """One machine for each pair of classes."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((rows.shape[1], len(self.pairs)), np.float32)
        for i, (a, b) in enumerate(self.pairs):
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            self.weights[:, i] = _machine(rows[own], np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the winning class's number, and its mean share (0 to 1) in its duels."""
        votes = np.zeros((len(rows), len(self.classes)), np.float32)
        for (a, b), margin in zip(self.pairs, (rows @ self.weights).T):
            won = 1 / (1 + np.exp(-4 * margin))
            votes[:, a] += won
            votes[:, b] += 1 - won
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(rows)), best] / max(1, len(self.classes) - 1) if self.pairs else np.ones(len(rows), np.float32)


class LanguageModel:
    """``predict`` gives the language and a confidence from 0 to 1 for rows of :func:`features`."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family_of = {language: family for family, own in FAMILIES.items() for language in own}
        families = np.array([family_of.get(x, x) for x in languages], object)
        self.families = Voters(rows, families)
        self.within = [Voters(rows[families == f], languages[families == f]) for f in self.families.classes]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.predict(rows)
        language = np.empty(len(rows), object)
        for number, voters in enumerate(self.within):
            own = np.flatnonzero(family == number)
            best, share = voters.predict(rows[own])
            language[own] = np.array(voters.classes, object)[best]
            sure[own] *= share
        return language, sure


def train(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 500) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of the text.

    The sample bounds what reaches the driver. Rows without a language or a letter are
    left out; without any other row there is no model.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    rates = {r["language"]: per_language / r["count"] for r in rows.groupBy("language").count().collect()}
    if not rates:
        return None
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("language"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.greatest(rate, F.lit(0.0)) * (1 << 20))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for found in features(batch.column(0)) for v in found]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), batch.column(1)], ["vector", "language"])

    found = sample.mapInArrow(measured, "vector binary, language string").collect()
    if not found:
        return None
    found.sort()
    return LanguageModel(np.stack([np.frombuffer(r["vector"], np.float32) for r in found]), np.array([r["language"] for r in found], object))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", unknown: str = "und") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1). NULL, empty and letterless texts are ``unknown`` with a score of 0."""
    kept = kept_columns(docs, ["lang_pred", "score"])
    has_letter: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, F.when(has_letter, F.col(text)).alias("_text"), has_letter.alias("_known"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for found in features(batch.column("_text")) if sent.value else ():
                language, score = sent.value.predict(found)
                languages.append(language)
                scores.append(score)
            known = batch.column("_known").to_numpy(zero_copy_only=False)
            none = ~known if sent.value else np.ones(len(known), bool)
            language = np.concatenate(languages) if languages else np.empty(len(known), object)
            score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(len(known))
            language[none], score[none] = unknown, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(language, pa.string()), pa.array(np.clip(score, 0, 1))],
                                             [*batch.schema.names[:-2], "lang_pred", "score"])

    schema = T.StructType([*rows.schema.fields[:-2], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predicted, schema)
