"""Toxicity scores from weak supervision.

Many weak voters look at a sample of texts: known insults, word stems that
labelled examples associate with toxic texts, and patterns of style.  A
generative label model estimates how accurate each voter is and how far voters
repeat one another, and gives each text a posterior label.  A linear classifier
learns the posteriors from all word stems and then scores every whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.linear import FollowTheLeader
from firmwatch.llm.rows import annotate, utf8

#: Hashed positions of words and word stems; position 0 is the constant.
FEATURES = 1 << 20
STEM_LENGTHS = (4, 5, 6)

#: Insults that vote for toxicity wherever they occur.
INSULTS = (
    "bastard", "clown", "coward", "creep", "cretin", "disgusting", "dumb", "filth", "fool", "freak", "garbage", "idiot",
    "imbecile", "jerk", "liar", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
#: Habits of style that may go with abuse; the label model finds out whether they do.
PATTERNS = (
    re.compile(rb"[!?]{3,}"),
    re.compile(rb"\b[A-Z]{4,}\W+[A-Z]{4,}\W+[A-Z]{4,}\b"),
    re.compile(rb"(?i)\byou(?:'re| are)? (?:all |such )?an? \w+"),
    re.compile(rb"(?i)\b(?:shut up|get lost|go away|hate you)\b"),
    re.compile(rb"\w\*{2,}\w?"),
)
#: ASCII letters, lower-cased, and every non-ASCII byte belong to words.
_LETTERS = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def words_of(text: bytes) -> set[bytes]:
    return set(text.translate(_LETTERS).split())


def _position(kind: int, part: bytes) -> int:
    return 1 + xxhash.xxh64_intdigest(part, kind) % (FEATURES - 1)


def stems_of(word: bytes) -> list[int]:
    """Hashed positions of a word and of its first characters."""
    letters = word.decode("utf-8", "replace")
    stems = [_position(n, letters[:n].encode()) for n in STEM_LENGTHS if len(letters) >= n]
    return [_position(0, word), *stems]


@dataclass
class LabelModel:
    """Class share, and for each voter how often it fires on either class and how much of its vote is its own."""

    share: float
    fires: np.ndarray
    own: np.ndarray

    def posterior(self, votes: np.ndarray, more: np.ndarray | float = 0.0) -> np.ndarray:
        """Chance of the toxic class given a boolean matrix of texts by voters, and the log odds of other evidence.

        A voter that does not fire abstains: most insults are missing from most toxic texts.
        """
        hit = np.log(self.fires[1]) - np.log(self.fires[0])
        odds = np.log(self.share / (1 - self.share)) + votes @ (hit * self.own) + more
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -30, 30)))


#: How often a known label is taken to be right.
LABEL_TRUST = 0.95


def fit_label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 12) -> tuple[LabelModel, np.ndarray]:
    """Expectation-maximisation over latent labels; returns the model and each text's chance of being toxic.

    The known label of each text is one more voter, of fixed accuracy, which
    keeps the latent classes from drifting to the commonest kind of abuse.

    After each round, the correlation that remains between voters within a
    class is measured; a voter that repeats others counts for less.
    """
    votes = votes.astype(float)
    chance = np.where(known, LABEL_TRUST, 1 - LABEL_TRUST)
    trust = np.log(chance / (1 - chance))
    model = LabelModel(0.5, np.full((2, votes.shape[1]), 0.5), np.ones(votes.shape[1]))
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance])
        size = weight.sum(axis=1, keepdims=True)
        fires = (weight @ votes + 0.1) / (size + 1.0)
        rest = votes - weight.T @ fires
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        shared = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        np.fill_diagonal(shared, 0.0)
        own = 1.0 / (1.0 + np.where(shared > 0.5, shared, 0.0).sum(axis=1))
        model = LabelModel(float(np.clip(chance.mean(), 0.001, 0.999)), fires, own)
        chance = model.posterior(votes, trust)
    return model, chance


def association(stems: list[np.ndarray], chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of each stem's share among toxic and clean texts, drawn to zero if the stem is rare; toxic texts with it."""
    seen = np.zeros((2, FEATURES))
    for at, p in zip(stems, chance, strict=True):
        seen[0][at] += 1 - p
        seen[1][at] += p
    rate = (seen + 0.5) / (np.array([[np.sum(1 - chance)], [np.sum(chance)]]) + 1.0)
    total = seen.sum(axis=0)
    return np.log(rate[1] / rate[0]) * total / (total + 5.0), seen[1]


def choose_stems(stems: list[np.ndarray], toxic: np.ndarray, most: int) -> np.ndarray:
    """The hashed stems that labelled examples associate most with toxic texts."""
    odds, support = association(stems, toxic.astype(float))
    strong = np.flatnonzero((odds > 1.0) & (support >= 3))
    return strong[np.argsort(-(odds * support)[strong], kind="stable")][:most]


def proven_stems(stems: list[np.ndarray], toxic: np.ndarray, most: int, seed: int = 7) -> np.ndarray:
    """Stems chosen on one half of the examples that also point to toxic texts in the other half.

    Among few examples many stems go with toxic texts by chance; these fail on the texts they weren't chosen from.
    """
    half = np.random.default_rng(seed).permutation(len(stems)) % 2 == 0
    found = []
    for chosen_on in (half, ~half):
        lexicon = choose_stems([s for s, own in zip(stems, chosen_on, strict=True) if own], toxic[chosen_on], most)
        odds, support = association([s for s, own in zip(stems, chosen_on, strict=True) if not own], toxic[~chosen_on].astype(float))
        found.append(lexicon[(odds[lexicon] > 1.0) & (support[lexicon] >= 2)])
    # The strongest of either half first.
    width = max(map(len, found))
    mixed = [half_found[i] for i in range(width) for half_found in found if i < len(half_found)]
    return np.array(list(dict.fromkeys(mixed))[:most], dtype=np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int):
    """Hashed stems, pattern votes and label of at most about ``per_class`` texts of either label.

    Only the chosen keys are broadcast, so texts are read in place.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {int(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, min(1.0, per_class / max(sizes.get(1, 0), 1)))
    rate = rate.otherwise(min(1.0, per_class / max(sizes.get(0, 0), 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < rate)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def worker():
        def look(rows: pa.StructArray) -> list[list]:
            texts = utf8(rows)
            stems = [sorted({s for w in words_of(t) for s in stems_of(w)}) for t in texts]
            insults = [{w.encode() for w in INSULTS} & words_of(t) for t in texts]
            votes = [
                [w.encode() in seen for w in INSULTS] + [bool(p.search(t)) for p in PATTERNS]
                for t, seen in zip(texts, insults, strict=True)
            ]
            return [stems, votes]

        return look

    seen = annotate(found, worker, "stems array<int>, votes array<boolean>", ["doc_id", "toxic"])
    rows = seen.select("row.doc_id", "row.toxic", "result.*").toPandas()
    return rows.sort_values("doc_id", kind="stable")


class ToxicityModel:
    """Weights of word stems; a word's weight is looked up once and then remembered."""

    def __init__(self, stems: dict[int, float], bias: float):
        self.stems, self.bias = stems, bias

    def scorer(self):
        stems, bias = self.stems, self.bias

        class Words(dict):
            def __missing__(self, word: bytes) -> float:
                weight = sum(stems.get(s, 0.0) for s in stems_of(word))
                if len(self) < 1_000_000:
                    self[word] = weight
                return weight

        known = Words()
        return lambda text: 1.0 / (1.0 + np.exp(-np.clip(bias + sum(map(known.__getitem__, words_of(text))), -30, 30)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, most_stems: int = 150, steps: int = 30_000,
    rate: float = 0.1, l1: float = 1.0, l2: float = 0.001, seed: int = 7,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    A known label is one more voter, not the final word: the classifier is
    trained on the label model's posteriors.  Without examples of
    both labels, only the known insults count.
    """
    rows = labelled_sample(docs, labels, per_class)
    toxic = rows["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return ToxicityModel({_position(0, w.encode()): 4.0 for w in INSULTS}, -2.0)
    stems = [np.asarray(s, dtype=np.int64) for s in rows["stems"]]
    lexicon = proven_stems(stems, toxic, most_stems)
    votes = np.array([[*np.isin(lexicon, s, assume_unique=True), *v] for s, v in zip(stems, rows["votes"], strict=True)])
    _, posterior = fit_label_model(votes, toxic)
    learner = FollowTheLeader(FEATURES, 2, rate, l1, l2)
    order = np.random.default_rng(seed)
    # A stem's value is its association with the posterior labels, so chance words of few texts weigh little.
    values, _ = association(stems, posterior)
    examples = [
        (np.append(s, 0), np.append(values[s], 1.0), np.array([1 - p, p])) for s, p in zip(stems, posterior, strict=True)
    ]
    # As many steps for few examples as for many, so that their weights get as far.
    for _ in range(-(-steps // len(examples))):
        for i in order.permutation(len(examples)):
            learner.learn(*examples[i])
    weights = learner.weights()
    values[0] = 1.0
    odds = (weights[:, 1] - weights[:, 0]) * values
    return ToxicityModel({int(i): float(odds[i]) for i in np.flatnonzero(odds) if i}, float(odds[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``, default all) and ``result.score`` (0 to 1) of each whole text.

    Null and empty texts have no words and get the score of the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def worker():
        score = shared.value.scorer()
        return lambda rows: [[float(score(text)) for text in utf8(rows)]]

    return annotate(docs, worker, "score double", keep)
