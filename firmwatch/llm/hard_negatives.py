"""Hard negatives for contrastive training, found exactly through shared candidate lists.

For each anchor the closest rows of its own label are positives.  A hard
negative is a row of another label that scores nearly as high as the positive,
but no higher.  Scores are inner products.

Anchors that point in similar directions form a pack.  For each pack, a task
sorts the candidates it holds once, by an upper bound of their inner product
with any unit vector in the pack: ``|x| * cos(max(0, angle to the pack's centre -
the pack's half-angle))``.  Every anchor of the pack walks down that one list and
stops when the bound proves that no later candidate can enter its results.
Packs lie in the shared folder and are read one at a time, candidates stay where
Spark's scan puts them, and only each task's best rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.llm.rows import read_file, stored
from firmwatch.llm.vectors import grid_vectors

#: Candidates that a task sorts and searches together, and anchors in a pack at most.
CANDIDATES, PACK = 131_072, 512
#: Directions that anchors are grouped by, fitted on a sample of at most ``SAMPLE`` anchors.
CENTRES, SAMPLE = 32, 4096
#: Covers the rounding of the bound, relative to the vectors' lengths.
_SLACK = 1e-6
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_FOUND = "anchor_id long, tag long, id long, score long"


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def fit_centres(vectors: np.ndarray, centres: int = CENTRES, passes: int = 8) -> np.ndarray:
    """Unit centres of directions by spherical k-means, started from evenly spaced rows."""
    units = _unit(vectors.astype(float))
    found = units[:: max(1, len(units) // centres)][:centres].copy()
    for _ in range(passes):
        nearest = (units @ found.T).argmax(axis=1)
        for k in np.unique(nearest):
            found[k] = units[nearest == k].sum(axis=0)
        found = _unit(found)
    return found


class Ranges:
    """The best ``limit`` candidates in each anchor's score ranges, highest score first, ties by smaller id."""

    def __init__(self, tags: np.ndarray, low: np.ndarray, high: np.ndarray, limit: int) -> None:
        self.tags, self.low, self.high, self.limit = tags, low, high, limit
        self.score = np.full((*low.shape, limit), _LEAST, dtype=np.int64)
        self.id = np.full((*low.shape, limit), _MOST, dtype=np.int64)

    def wanted(self) -> np.ndarray:
        """The least score that can still enter a range."""
        return np.maximum(self.low, self.score[:, :, -1])

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in scores of ``anchors`` (rows) with candidates (columns) where ``allowed``."""
        wanted = self.wanted()
        for r in range(self.low.shape[1]):
            fits = allowed & (scores >= wanted[anchors, r, None]) & (scores <= self.high[anchors, r, None])
            row, col = np.nonzero(fits)
            if not len(row):
                continue
            changed, place = np.unique(row, return_inverse=True)
            held = anchors[changed]
            owner = np.concatenate([place, np.repeat(np.arange(len(held)), self.limit)])
            score = np.concatenate([scores[row, col], self.score[held, r].ravel()])
            key = np.concatenate([ids[col], self.id[held, r].ravel()])
            order = np.lexsort((key, ~score, owner))  # ~score falls as score rises and cannot overflow
            owner, score, key = owner[order], score[order], key[order]
            new = np.ones(len(owner), dtype=bool)  # equal rows count once
            new[1:] = (owner[1:] != owner[:-1]) | (score[1:] != score[:-1]) | (key[1:] != key[:-1])
            owner, score, key = owner[new], score[new], key[new]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            best = rank < self.limit
            self.score[held, r], self.id[held, r] = _LEAST, _MOST
            self.score[held[owner[best]], r, rank[best]] = score[best]
            self.id[held[owner[best]], r, rank[best]] = key[best]


def walk(pack: dict[str, np.ndarray], found: dict[str, np.ndarray], same: bool, ranges: Ranges) -> int:
    """Let every anchor of a pack walk the candidates' shared list; the number of candidates looked at.

    Both hold ``id``, ``label`` and ``x``.  ``same`` asks for candidates of the
    anchor's own label (other than itself), else for those of other labels.
    """
    anchors, x = pack["x"].astype(float), found["x"].astype(float)
    lengths, reach = np.linalg.norm(x, axis=1), np.linalg.norm(anchors, axis=1)
    units = _unit(anchors)
    centre = _unit(units.sum(axis=0, keepdims=True))[0]
    half_angle = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(_unit(x) @ centre, -1, 1))
    bound = lengths * np.cos(np.maximum(0, angle - half_angle)) + _SLACK * lengths
    order = np.argsort(-bound, kind="stable")
    if lengths.max() * reach.max() >= 1 << 53:  # beyond exact floats
        anchors, x = pack["x"], found["x"]
    start, step = 0, 256
    while start < len(order):
        alive = np.nonzero(reach * bound[order[start]] + 0.5 >= ranges.wanted().min(axis=1))[0]
        if not len(alive):
            break
        part = order[start : start + step]
        scores = (anchors[alive] @ x[part].T).astype(np.int64)
        alike = pack["label"][alive, None] == found["label"][part]
        allowed = alike & (pack["id"][alive, None] != found["id"][part]) if same else ~alike
        ranges.add(alive, scores, found["id"][part], allowed)
        start, step = start + step, min(2 * step, 4096)
    return min(start, len(order))


def _arrays(rows: pa.RecordBatch, width: int) -> dict[str, np.ndarray]:
    x = rows.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return {"id": rows.column("id").to_numpy(), "label": rows.column("label").to_numpy(zero_copy_only=False), "x": x}


def _packs(files: list[str], width: int, limit: int) -> Iterator[tuple[dict[str, np.ndarray], Ranges]]:
    """Read the anchors pack by pack; anchors in a pack share their nearest centre."""
    for path in files:
        with read_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(PACK):
                groups = batch.column("centre").to_numpy()
                for group in np.unique(groups):
                    rows = batch.filter(pa.array(groups == group))
                    parts = [rows.column(c).to_pylist() for c in ("tags", "low", "high")]
                    most = max(map(len, parts[0]))
                    # Anchors with fewer ranges get empty ones, which nothing fits.
                    filled = [
                        np.array([v + [fill] * (most - len(v)) for v in part], dtype=np.int64)
                        for part, fill in zip(parts, (0, _MOST, _LEAST), strict=True)
                    ]
                    yield _arrays(rows, width), Ranges(*filled, limit)


def best_in_ranges(rows: DataFrame, goals: DataFrame, width: int, same: bool, limit: int) -> DataFrame:
    """The first ``limit`` rows in each score range of each anchor: ``anchor_id, tag, id, score, rank``.

    ``goals`` has a row per anchor with ``id, label, x, centre`` and the arrays
    ``tags``, ``low`` and ``high``, which name the ranges and their inclusive ends.
    """
    by_direction = goals.repartitionByRange("centre", F.xxhash64("id")).sortWithinPartitions("centre")
    files = stored(by_direction, "anchors").inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def best() -> Iterator[pa.RecordBatch]:
            together = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            found = _arrays(together, width)
            for pack, ranges in _packs(files, width, limit):
                walk(pack, found, same, ranges)
                anchor, r, place = np.nonzero(ranges.id != _MOST)
                columns = pack["id"][anchor], ranges.tags[anchor, r], ranges.id[anchor, r, place], ranges.score[anchor, r, place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "tag", "id", "score"])

        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES):
                held.append(batch.slice(start, CANDIDATES))
                if sum(b.num_rows for b in held) >= CANDIDATES:
                    yield from best()
                    held.clear()
        if held:
            yield from best()

    found = rows.select("id", F.col("label").cast("long"), "x").mapInArrow(search, _FOUND)
    # Equal rows found by several tasks get one rank.
    rank = F.dense_rank().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= limit).distinct()


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels with ``least_percent`` to 100 % of its score.

    ``is_anchor`` is a condition on the column ``id``, the key.  Keys and labels are whole
    numbers; entries of vectors become ``floor(256 * entry)``.  Rows that lack a
    key, a label or a complete vector take no part, equal rows count once, and
    scores that tie are ordered by key.  An anchor without other rows of its
    label has no result, nor has a positive without such negatives or with a
    score below zero.  Scores must fit a long.  Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows, width = grid_vectors(df, key, vector, label)
    anchors = rows.where(is_anchor).dropDuplicates(["id", "label", "x"])
    sample = [r.x for r in anchors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("x").collect()]
    centres = fit_centres(np.array(sample).reshape(-1, max(width, 1))) if sample else np.zeros((1, max(width, 1)))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield batch.append_column("centre", pa.array((x @ centres.T).argmax(axis=1).astype(np.int32)))

    anchors = anchors.select("id", F.col("label").cast("long"), "x")
    anchors = stored(anchors.mapInArrow(nearest, "id long, label long, x array<bigint>, centre int"), "anchors")
    every = {"tags": 0, "low": _LEAST, "high": _MOST}
    goals = anchors.select("*", *[F.array(F.lit(v).cast("long")).alias(name) for name, v in every.items()])
    near = stored(best_in_ranges(rows, goals, width, same=True, limit=positives), "positives")

    low = F.expr(f"(score * {least_percent} + 99) div 100")  # rounded up
    ranges = near.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("id").alias("tags"), low.alias("low"), F.col("score").alias("high"))).alias("r")
    )
    goals = anchors.join(ranges, "id").select(*anchors.columns, "r.tags", "r.low", "r.high")
    far = best_in_ranges(rows, goals, width, same=False, limit=negatives)
    scores = near.select("anchor_id", F.col("id").alias("tag"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor_id", "tag"]).select(
        "anchor_id",
        F.col("tag").alias("positive_id"),
        F.col("rank").cast("int"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
