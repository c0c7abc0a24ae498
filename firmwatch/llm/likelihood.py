"""Log-probabilities of texts under a language model learned from a corpus.

A word's chance is the chance of its class given the classes before it, from a
log-bilinear model, times the word's share of its class, from counts over the
whole training corpus.  The commonest words are classes of their own; the rest
are put together by their endings.  Counts of common words are sent to every
task; counts of rare words, whose number grows with the corpus, are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.llm.log_bilinear import LogBilinearModel, NoiseContrastiveTrainer
from firmwatch.llm.rows import ROWS_AT_ONCE, annotate, stored, utf8

#: Stands for the end of a text; no word is empty.
END = b""
#: Added to every count, and given to one unseen word.
SMOOTHING = 0.1
#: Words counted in one go before a task passes them on.
_HELD_WORDS = 300_000


def text_words(text: bytes) -> list[bytes]:
    """Runs between ASCII white space with A-Z lower-cased, then the end."""
    return [*text.lower().split(), END]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield utf8(pa.StructArray.from_arrays(batch.slice(start, ROWS_AT_ONCE).columns, names=batch.schema.names))


def count_words(training: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all training texts; tasks add up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for texts in _texts(batches):
            for text in texts:
                held.update(text_words(text))
                if len(held) > _HELD_WORDS:
                    yield from _word_rows(held)
                    held = Counter()
        yield from _word_rows(held)

    partial = training.select("text").mapInArrow(count, "word binary, n long")
    return stored(partial.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _word_rows(counts: Counter) -> Iterator[pa.RecordBatch]:
    words, sizes = list(counts), list(counts.values())
    for start in range(0, len(words), 50_000):
        part = slice(start, start + 50_000)
        yield pa.RecordBatch.from_arrays([pa.array(words[part], pa.binary()), pa.array(sizes[part], pa.int64())], ["word", "n"])


def common_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The commonest words with their counts: all above a threshold that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    total, least = 0, None
    # One row per eighth of a power of two.
    for row in sizes.orderBy(F.desc("step")).collect():
        total += row["words"]
        if total > most:
            break
        least = row["least"]
    if least is None:
        return {}
    rows = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return {bytes(w): int(n) for w, n in zip(rows["word"], rows["n"], strict=True)}


class _Endings(dict):
    """The class that words with the same last two bytes share."""

    def __init__(self, first: int, count: int):
        super().__init__()
        self.first, self.count = first, count

    def __missing__(self, ending: bytes) -> int:
        found = self[ending] = self.first + xxhash.xxh32_intdigest(ending) % self.count
        return found

    def __reduce__(self):
        return _Endings, (self.first, self.count)


class WordClasses:
    """The class of each word: a few common words have their own, the others share one by their last bytes."""

    def __init__(self, own: list[bytes], endings: int):
        self.own, self.endings = {w: i for i, w in enumerate(own)}, _Endings(len(own), endings)
        self.size = len(own) + endings

    def of(self, words: list[bytes]) -> list[int]:
        own, endings = self.own, self.endings
        return [own[w] if w in own else endings[w[-2:]] for w in words]


@dataclass
class CorpusModel:
    """What every task needs to score texts."""

    common: dict[bytes, float]  # log10 of the smoothed count
    classes: WordClasses
    class_mass: np.ndarray
    model: LogBilinearModel


def _class_mass(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    """Smoothed number of training tokens in each class, one unseen word included."""
    size = classes.size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(size)
        for batch in batches:
            at = np.array(classes.of(batch.column(0).to_pylist()), dtype=np.int64)
            mass += np.bincount(at, batch.column(1).to_numpy() + SMOOTHING, size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(mass)], ["class", "mass"])

    rows = counts.select("word", "n").mapInArrow(add, "class long, mass double").groupBy("class").agg(F.sum("mass").alias("mass"))
    mass = np.full(size, SMOOTHING)
    for row in rows.collect():
        mass[row["class"]] += row["mass"]
    return mass


def _train(training: DataFrame, classes: WordClasses, mass: np.ndarray, width: int, reach: int, rounds: int):
    """Noise-contrastive training on every word of all texts, once a round.

    Tasks start alike, learn from their own texts and are averaged.
    """
    shares = mass / mass.sum()
    model = LogBilinearModel.start(shares, width, reach, seed=7)
    for _ in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast((model, classes, shares))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            begun, known, noise = shared.value
            trainer = NoiseContrastiveTrainer(begun.from_flat(begun.flat()), noise)
            for texts in _texts(batches):
                trainer.learn([known.of(text_words(t)) for t in texts])
            if trainer.seen:
                values = trainer.model.flat().astype(np.float64) * trainer.seen
                columns = [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), trainer.seen))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "total", "weight"])

        learned = training.select("text").mapInArrow(learn, "place long, total double, weight long")
        rows = learned.groupBy("place").agg((F.sum("total") / F.sum("weight")).alias("value")).toPandas()
        if len(rows):
            model = model.from_flat(rows.sort_values("place")["value"].to_numpy())
    return model


def _rare_words(docs: DataFrame, counts: DataFrame, common) -> DataFrame:
    """For each text key, the known rare words' number and sum of ``log10(count)``, each raised by one."""

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value.common
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                keys, words, sizes = [], [], []
                texts = utf8(pa.StructArray.from_arrays(part.columns, names=part.schema.names))
                for key, text in zip(part.column(0).to_pylist(), texts, strict=True):
                    rare = Counter(filterfalse(known.__contains__, text_words(text)))
                    keys += [key] * len(rare)
                    words += rare.keys()
                    sizes += rare.values()
                columns = [pa.array(keys, pa.int64()), pa.array(words, pa.binary()), pa.array(sizes, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "times"])

    rare = docs.select("key", "text").mapInArrow(list_rare, "key long, word binary, times int")
    return (
        rare.join(counts, "word")
        .groupBy("key")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTHING) + 1)).alias("rare_log"))
    )


def score_texts(
    docs: DataFrame, training: DataFrame, most_common: int = 300_000, own_classes: int = 128, endings: int = 64,
    width: int = 24, reach: int = 4, rounds: int = 2,
) -> DataFrame:
    """Score every whole text of ``docs`` with a model of the texts of ``training``.

    Counts and training cover all training texts; each of ``rounds`` passes
    predicts every word from those before it.  Returns ``doc_id``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (smoothed word frequencies
    alone) and ``score``, both log10.  A null text is empty and has only its
    end; repeated rows each get their own result.  Without training texts every
    word is unseen.
    """
    counts = count_words(training)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = common_words(counts, most_common)
    classes = WordClasses([END, *[w for w in list(common)[: own_classes] if w != END]][:own_classes], endings)
    mass = _class_mass(counts, classes)
    model = _train(training, classes, mass, width, reach, rounds)
    weights = np.log10(np.fromiter(common.values(), dtype=np.float64, count=len(common)) + SMOOTHING)
    logs = dict(zip(common, weights.tolist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(CorpusModel(logs, classes, mass, model))

    def worker():
        known: CorpusModel = shared.value
        log_mass = np.log10(known.class_mass)

        def score(rows: pa.StructArray) -> list[list]:
            words = [text_words(t) for t in utf8(rows)]
            # No weight is zero, since a known word occurs at least once.
            found = [list(filter(None, map(known.common.get, text))) for text in words]
            classed = [known.classes.of(text) for text in words]
            flat = np.fromiter(chain.from_iterable(classed), dtype=np.int64)
            gain = known.model.log_chances(classed).astype(np.float64) / np.log(10) - log_mass[flat]
            sizes = [len(text) for text in words]
            starts = np.cumsum([0, *sizes[:-1]])
            return [sizes, list(map(len, found)), list(map(sum, found)), np.add.reduceat(gain, starts).tolist()]

        return score

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    scored = annotate(keyed, worker, "n_tokens long, n_common long, common_log double, class_log double", ["doc_id", "key"])
    rare = _rare_words(keyed, counts, shared)
    # Equal rows have equal keys, under which their rare words were added up together.
    each = scored.select("row.*", "result.*").withColumn("rows", F.count("*").over(Window.partitionBy("key")))
    joined = each.join(rare, "key", "left").withColumns({
        "rare_known": F.coalesce(F.col("rare_known") / F.col("rows"), F.lit(0.0)),
        "rare_log": F.coalesce(F.col("rare_log") / F.col("rows"), F.lit(0.0)),
    })
    # An unseen word counts log10(0.1) = -1, which the joined sums make up for where the word is known.
    counted = F.col("common_log") + F.col("rare_log") - (F.col("n_tokens") - F.col("n_common"))
    scale = float(np.log10(totals[0] + SMOOTHING * (totals[1] + 1)))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.round("rare_known").cast("long")).alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * scale).alias("base_score"),
        (counted + F.col("class_log")).alias("score"),
    )
