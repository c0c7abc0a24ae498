"""Language identification with sparse softmax regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  Document frequencies
are counted over the whole corpus; the classifier is fitted on a bounded sample
per language with follow-the-regularised-leader and elastic-net penalties, and
a temperature fitted on held-back rows calibrates its probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.linear import FollowTheLeader, fit_temperature, softmax
from firmwatch.llm.rows import annotate

#: Hashed n-gram positions, and the n-gram lengths that share them.
FEATURES = 1 << 15
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the lower-cased text."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    hashed = np.zeros(len(points), dtype=np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        # Each step extends the n-gram hashes by the next character.
        hashed = (hashed[: len(points) - n + 1] ^ points[n - 1 :]) * np.uint32(2654435761)
        hashed ^= hashed >> np.uint32(15)
        if n in LENGTHS and len(hashed):
            counts += np.bincount(hashed % np.uint32(FEATURES), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    inverse_frequency: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Positions and values of the text's unit-length TF-IDF vector."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.inverse_frequency[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letters(text):
            return UNDETERMINED, 0.0
        at, values = self.vector(text)
        chances = softmax(values @ self.weights[at] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and how many hold each n-gram position, over all rows."""

    def count(batches):
        total, found = 0, np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += 1
                found += ngram_counts(text) > 0
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1), pa.int64()), pa.array(np.append(found[at], total), pa.int64())], ["at", "n"]
        )

    partial = docs.select("text").where("text is not null").mapInArrow(count, "at long, n long")
    counted = partial.groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(FEATURES + 1, dtype=np.int64)
    frequency[counted["at"].to_numpy()] = counted["n"].to_numpy()
    return int(frequency[-1]), frequency[:-1]


def labelled_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` different texts of each language, chosen by the hash of the text.

    Repeated texts count once, so that copies take no other text's or language's place.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    texts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["lang"]: r["texts"] for r in texts.collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.where(chance < share[F.col("lang")]).distinct()
    return sorted((r["lang"], r["text"]) for r in chosen.toLocalIterator())


def train_language_model(
    labelled: DataFrame, corpus: DataFrame, per_language: int = 1000, passes: int = 4, rate: float = 0.5,
    l1: float = 0.02, l2: float = 0.01, seed: int = 7,
) -> LanguageModel:
    """Fit on ``labelled`` (``text``, ``lang``), with n-gram statistics of every text of ``corpus``.

    A fifth of the sample is held back for the temperature.  Without labelled
    texts the model has no languages and calls every text undetermined.
    """
    total, frequency = document_frequencies(corpus)
    sample = labelled_sample(labelled, per_language)
    languages = sorted({lang for lang, _ in sample})
    model = LanguageModel(languages, np.log((1.0 + total) / (1.0 + frequency)) + 0.1, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    order = np.random.default_rng(seed).permutation(len(sample))
    vectors = [(*model.vector(sample[i][1]), languages.index(sample[i][0])) for i in order]
    held = len(vectors) // 5
    learner = FollowTheLeader(FEATURES, len(languages), rate, l1, l2)
    for _ in range(passes):
        for at, values, label in vectors[held:]:
            learner.learn(at, values, np.eye(len(languages))[label])
    model.weights = learner.weights()
    if held:
        scores = np.array([values @ model.weights[at] for at, values, _ in vectors[:held]])
        model.temperature = fit_temperature(scores, np.array([label for *_, label in vectors[:held]]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``, default all) and ``result`` (``lang_pred``, ``score``) of each whole text.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def worker():
        def predict(rows: pa.StructArray) -> list[list]:
            found = [shared.value.predict(text) for text in rows.field("text").to_pylist()]
            return [[lang for lang, _ in found], [score for _, score in found]]

        return predict

    return annotate(docs, worker, "lang_pred string, score double", keep)
